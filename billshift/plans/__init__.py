"""Workflows composed of the operators: extension, compensation, request queue."""
