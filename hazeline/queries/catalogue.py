"""Catalogue of all predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil

from hazeline import queries

_QUERY_MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    if module_info.ispkg
]
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
