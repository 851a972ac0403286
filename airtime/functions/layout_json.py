"""Parsing of saved report layouts (JSON text kept verbatim in storage).

Only the fields the reports read are parsed; anything else stays in the
stored text.  A field of the wrong JSON type reads as NULL."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime import catalog

MODULE_SCHEMA = ("struct<id: string, name: string, visible: boolean, heatmapEnabled: boolean, "
                 "enabledMetrics: array<string>, enabledKpis: array<string>, "
                 "enabledDailyMetrics: array<string>>")


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (``{}`` included) and nothing
    else.  Read as the only element of an array, text after the object is an
    error or a second element."""
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.size(alone) == 1) & F.get(alone, 0).isNotNull(),
                      F.lit(False))


def string_id(element_json: Column) -> Column:
    """The 'id' of one module's JSON text when it is a JSON string, else
    NULL (a number or object id is not a module id)."""
    value = F.try_parse_json(element_json)
    is_string = F.schema_of_variant(F.variant_get(value, "$.id", "variant")) == "STRING"
    return F.when(is_string, F.try_variant_get(value, "$.id", "string"))


def parsed_modules(text: Column) -> Column:
    """The 'modules' array of a layout, or NULL when the text is not a JSON
    object or has no 'modules' array.  Modules are parsed one by one, so an
    entry that is not an object reads as NULL fields without invalidating
    the layout; each module's ``id`` is set only when it is a JSON string."""
    raw = F.from_json(text, "struct<modules: array<string>>")["modules"]
    modules = F.transform(raw, lambda e: F.from_json(e, MODULE_SCHEMA).withField("id", string_id(e)))
    starts_as_array = F.coalesce(
        F.trim(F.get_json_object(text, "$.modules")).startswith("["), F.lit(False))
    return F.when(is_json_object(text) & starts_as_array, modules)


def server_default_layout() -> str:
    """The layout JSON served to tenants without a usable saved one."""
    modules = []
    for position, (module_id, name) in enumerate(catalog.SERVER_DEFAULT_MODULES):
        module = {"id": module_id, "name": name, "visible": True}
        if position >= 2:
            module["heatmapEnabled"] = True
        modules.append(module)
    return json.dumps({"modules": modules})


def first_module(modules: Column, module_id: str) -> Column:
    """The first module with the given id, or NULL."""
    return F.get(F.filter(modules, lambda m: m["id"] == F.lit(module_id)), 0)
