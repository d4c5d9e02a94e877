"""Tests for the cache that Python workers reuse across tasks."""

import weakref

from backglance.llm import tasks


class Model:
    def __init__(self, name):
        self.name = name


def test_worker_cache_evicts_model_once_tasks_stop_using_it():
    model_ref = weakref.ref(tasks.get_or_build_cached(Model, "large"))
    tasks._release_memory()
    assert tasks.get_or_build_cached(Model, "large") is model_ref()
    tasks._release_memory()
    assert model_ref() is not None
    tasks._release_memory()
    assert model_ref() is None
