"""Parse and serialize delimited text records, one per line."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    from_csv,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from brokerbook.functions.logic import all_of
from brokerbook.operators.rows import with_columns_no_pushdown

# Escape sequences a lossless dialect uses to encode line breaks, in the order they are applied on write.
_ESCAPES = {"%": "%25", "\r": "%0D", "\n": "%0A"}
# Above this field count, Spark's CSV parser raises an error instead of reporting a corrupt record.
_MAX_FIELDS = 20_000


@dataclass(frozen=True)
class Dialect:
    """The delimited text format used by a source system.

    If ``quote`` is set, fields containing the delimiter or quote are quoted, and embedded quotes are doubled.
    Backslashes and spaces are literal, and an empty field is null. A ``lossless`` dialect also preserves empty
    strings (as two quotes) and line breaks (as ``%0A`` and ``%0D``, with ``%25`` for a percent sign).
    """

    delimiter: str = ";"
    quote: str | None = None
    lossless: bool = False

    def __post_init__(self):
        if not self.delimiter or (
            self.quote is not None
            and (len(self.quote) != 1 or self.quote in self.delimiter)
        ):
            raise ValueError(
                "a dialect needs a delimiter, and its quote must be one other character"
            )
        if self.lossless and self.quote is None:
            raise ValueError("a lossless dialect needs a quote")

    def parse(self, lines_df: DataFrame, schema: StructType | str) -> DataFrame:
        """Parse ``raw_line`` into the schema's columns and add a ``well_formed`` flag.

        A record is corrupt if its field count is wrong or a value fails to cast. All its fields are set to null.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        split_df = with_columns_no_pushdown(
            lines_df, {"_record": self._split(len(schema))}
        )
        raw_values = [self._text(col(f"_record._{i}")) for i in range(len(schema))]
        values = {
            field.name: raw.try_cast(field.dataType)
            for field, raw in zip(schema, raw_values)
        }
        cast_pairs = [
            (values[field.name], raw)
            for field, raw in zip(schema, raw_values)
            if field.dataType != StringType()
        ]
        matches_schema = isnull("_record._corrupt") & all_of(
            value.isNull() == raw.isNull() for value, raw in cast_pairs
        )
        columns = {
            name: when(col("well_formed"), value) for name, value in values.items()
        }
        return (
            split_df.withColumn("well_formed", isnotnull("raw_line") & matches_schema)
            .withColumns(columns)
            .drop("_record")
        )

    def record(self, fields: Sequence[Column]) -> Column:
        """Serialize the fields as one line. Line breaks become spaces unless the dialect is lossless.

        Most records need no quoting or escaping, so a single check across all fields lets them skip that step.
        """
        values = [field.cast("string") for field in fields]
        special_chars = re.escape(
            "".join([self.delimiter, self.quote or "", *_ESCAPES])
        )
        needs_escaping = concat_ws("", *values).rlike(
            f"[{special_chars}]"
        ) | array_contains(array(*values), "")
        return when(needs_escaping, self._joined(map(self._written, values))).otherwise(
            self._joined(values)
        )

    def _joined(self, values: Iterable[Column]) -> Column:
        return concat_ws(
            self.delimiter, *(coalesce(value, lit("")) for value in values)
        )

    def _split(self, num_fields: int) -> Column:
        """Split ``raw_line`` into a struct of strings ``_0``, ``_1``, ..., setting ``_corrupt`` on a wrong count."""
        line = col("raw_line")
        if self.quote is None:
            parts = split(line, re.escape(self.delimiter), num_fields + 1)
            fields = (get(parts, i).alias(f"_{i}") for i in range(num_fields))
            return struct(
                *fields, when(size(parts) != num_fields, line).alias("_corrupt")
            )
        options = {
            "sep": self.delimiter.replace("\\", "\\\\"),
            "quote": self.quote,
            "escape": self.quote,
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "_corrupt",
            # A line never contains a line feed, so this effectively disables both options.
            "nullValue": "\n",
            "charToEscapeQuoteEscaping": "\n",
        }
        fields = ", ".join(f"_{i} string" for i in range(num_fields))
        unquoted = regexp_replace(
            line, "{0}[^{0}]*{0}".format(re.escape(self.quote)), ""
        )
        delimiter_count = regexp_count(unquoted, lit(re.escape(self.delimiter)))
        too_many_fields = (octet_length(line) > _MAX_FIELDS) & (
            delimiter_count > _MAX_FIELDS
        )
        # Prepend a dummy field so that empty lines and lines starting with a byte order mark parse normally.
        padded = concat(
            lit(self.delimiter),
            when(too_many_fields, self.delimiter * num_fields).otherwise(line),
        )
        return from_csv(padded, f"_padding string, {fields}, _corrupt string", options)

    def _text(self, field: Column) -> Column:
        if not self.lossless:
            return nullif(field, lit(""))
        for character, escape in reversed(_ESCAPES.items()):
            field = replace(field, lit(escape), lit(character))
        return field

    def _written(self, value: Column) -> Column:
        for character, replacement in (
            _ESCAPES if self.lossless else dict.fromkeys("\r\n", " ")
        ).items():
            value = replace(value, lit(character), lit(replacement))
        if self.quote is None:
            return value
        needs_quoting_pattern = "|".join(
            [
                re.escape(self.delimiter),
                re.escape(self.quote),
                *[r"\A\z"] * self.lossless,
            ]
        )
        quote = lit(self.quote)
        quoted = concat(quote, replace(value, quote, lit(self.quote * 2)), quote)
        return when(value.rlike(needs_quoting_pattern), quoted).otherwise(value)
