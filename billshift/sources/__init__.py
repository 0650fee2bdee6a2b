"""Reading, checking, backing up and publishing the billing tables."""
