"""Parsing of remote-series API responses.

A response body is a JSON array of ``{"data": "dd/MM/yyyy", "valor": "<decimal>"}``
elements. Bodies are parsed in the JVM: the array is split into raw element
texts with ``from_json(..., 'array<string>')`` and each element is read with
``get_json_object``, so an element that is not an object, or a ``valor`` sent
as a JSON number, does not spoil its neighbours. ``json_array_length`` tells a
complete array from an error object or a body cut off mid-way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruralcast.functions.dates import parse_dmy
from ruralcast.functions.numbers import parse_number


def is_ok_response(status: str = "http_status") -> Column:
    return F.col(status) == 200


def is_json_array(payload: str = "payload") -> Column:
    """True when the text is a complete JSON array (NULL, objects and cut-off bodies are not)."""
    # Inside another array, text after the end of the payload is an error or a second element.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(payload), F.lit("]"))) == 1
    return F.coalesce(F.col(payload).rlike(r"^[ \t\r\n]*\[") & alone, F.lit(False))


def payload_elements(payloads: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of every well-formed 200 response.

    Returns ``keep`` columns plus ``position`` (1-based), the raw ``data`` and
    ``valor`` texts, and their parsed ``obs_date`` and ``value`` (NULL when
    unusable).
    """
    ok = payloads.filter(is_ok_response() & is_json_array())
    exploded = ok.select(*keep, F.posexplode(F.from_json("payload", "array<string>")).alias("_pos", "_elem"))
    data = F.get_json_object("_elem", "$.data")
    valor = F.get_json_object("_elem", "$.valor")
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("position"),
        data.alias("data"), valor.alias("valor"),
        parse_dmy(data).alias("obs_date"), parse_number(valor).alias("value"),
    )
