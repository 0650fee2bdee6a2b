"""All ready-made jobs by name, collected from the job modules."""

import importlib

MODULES = ["packages", "scope", "unpaid", "anomalies", "servers", "quality", "runs", "requests", "streams", "payments"]


def all_jobs():
    jobs = {}
    for name in MODULES:
        mod = importlib.import_module(f"billshift.jobs.{name}")
        for attr in dir(mod):
            fn = getattr(mod, attr)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not attr.startswith("_"):
                jobs[attr] = fn
    return jobs
