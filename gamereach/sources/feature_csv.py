"""Export feature tables as CSV for other tools, and read feature CSV files for scoring.

These files have hundreds of fields, and names may differ only in case, which Spark's CSV source
does not allow. They are therefore handled as lines and sparse entries, never as columns.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat_ws,
    expr,
    get,
    isnull,
    lit,
    nullif,
    size,
    split,
    when,
)

from gamereach.functions.columns import quote_identifier
from gamereach.functions.csv import csv_fields
from gamereach.functions.values import feature_number
from gamereach.model.alignment import (
    header_lookups,
    locate_features,
    locate_nonzero,
    place_of,
    read_values,
    normalize_feature_names,
    sparse_entries,
    was_found,
)
from gamereach.model.features import FeatureSpace
from gamereach.sources.headers import (
    BLANK,
    parse_header_names,
    join_headers,
    malformed_reason,
    find_header_indices,
)
from gamereach.sources.records import RECORD_ID_COLUMNS

# The last column of an exported feature table, which holds the class code.
TARGET_HEADER = "Estimated_owners"

# Disable quoting and use a separator that never occurs, so preformatted lines are written as is.
_PASS_THROUGH_OPTIONS = {"quote": "", "sep": "\x1f", "comment": "\x1e"}
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f]")
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_IS_FIRST_IN_TASK = f"monotonically_increasing_id() % {2**33} = 0"


def write_feature_csv(df: DataFrame, space: FeatureSpace, key: str, path: str) -> None:
    """Write the key, ``entries`` and ``class_code`` to a folder of CSV files, each with a header.

    Keys are not escaped, so they must not contain commas, quotes or line breaks.
    """
    buffer = io.StringIO()
    csv.writer(buffer).writerow([key, *space.names, TARGET_HEADER])
    header = buffer.getvalue().removesuffix("\r\n")
    record = _format_dense_record(key, space.width)
    if _CONTROL_CHARACTER.search(header):
        # The CSV writer would alter this header, so prepend it to each partition's first line.
        lines = df.select(
            concat_ws("\n", when(expr(_IS_FIRST_IN_TASK), header), record)
        )
        lines.write.option("maxRecordsPerFile", 0).text(path)
    else:
        df.select(record.alias(header)).write.options(**_PASS_THROUGH_OPTIONS).csv(
            path, header=True
        )


def _format_dense_record(key: str, width: int) -> Column:
    """Format a sparse row as a dense CSV line.

    Each run of zeros is generated in one step, and whole-number features are written without ``.0``.
    """
    zeros_before = f"""zip_with(
        array_append(entries.slot, {width}), array_prepend(entries.slot, -1),
        (slot, previous) -> repeat('0,', slot - previous - 1))"""
    values = "array_append(CAST(entries.value AS array<string>), string(class_code))"
    fields = f"zip_with({zeros_before}, {values}, (zeros, value) -> zeros || value)"
    return expr(
        f"concat({quote_identifier(key)}, ',', replace(array_join({fields}, ','), '.0,', ','))"
    )


def _count_unparseable() -> Column:
    """Count the features in a record's header whose values cannot be parsed as numbers."""

    def is_unparseable(location: Column) -> Column:
        return (
            was_found(location)
            & feature_number(get("fields", place_of(location))).isNull()
        )

    return size(F.filter("located", is_unparseable))


def _count_defaulted(space: FeatureSpace) -> Column:
    """Count a record's null ``values`` plus the indicators missing from it or its header."""
    n_indicators = space.width - len(space.dense_slots)
    n_fields = array_size("fields")
    n_present = size(F.filter("indicator_places", lambda index: index < n_fields))
    return (
        n_indicators
        - n_present
        + size(F.filter("values", lambda item: item["value"].isNull()))
    )


@dataclass(frozen=True)
class FeatureFiles:
    """Feature file records, each joined to the header of its own file.

    Attributes:
        headers: One row per file with a header: its column count and model feature positions.
        body: Non-header records with their header metadata, their ``fields``, and a ``reason``
            if rejected.
    """

    space: FeatureSpace
    headers: DataFrame
    body: DataFrame
    carried: Sequence[str]

    @classmethod
    def of(
        cls,
        records: DataFrame,
        space: FeatureSpace,
        *,
        quoting: bool = False,
        any_spelling: bool = False,
        carried: Sequence[str] = (),
    ) -> FeatureFiles:
        """Resolve each header once, and join it to its file's records.

        Args:
            quoting: Whether names and values may be quoted. If false, every comma is a delimiter,
                and an empty record is treated as having all values missing.
            any_spelling: Whether to normalize feature names, so ``Peak CCU`` matches ``peak_ccu``.
            carried: Non-feature columns to pass through as strings.
        """
        text, names = col("record_text"), col("names")
        features = normalize_feature_names(names, space) if any_spelling else names
        headers = (
            records.filter("record_no = 0")
            .withColumn(
                "names", parse_header_names(text) if quoting else split(text, ",")
            )
            .withColumn("features", features)
            .select(
                "file_name",
                "features",
                array_size(names).alias("n_columns"),
                array_size(array_distinct(names)).alias("n_names"),
                locate_features(col("features"), space).alias("located"),
                find_header_indices(carried, names).alias("carried_places"),
            )
            .withColumns(header_lookups(col("features"), col("located"), space))
            .drop("features")
        )
        reason = malformed_reason(array_size("fields"), col("n_columns"))
        body = (
            join_headers(records, headers)
            .withColumn("fields", csv_fields(text) if quoting else split(text, ","))
            .withColumn("reason", reason if quoting else nullif(reason, lit(BLANK)))
        )
        return cls(space, headers, body, carried)

    def aligned(
        self, *, already_scaled: bool = False, count_defaults: bool = False
    ) -> DataFrame:
        """Return each record's ids, pass-through columns, model-ready ``entries`` and ``reason``.

        A rejected record has no entries, and keeps its ``record_text`` instead.

        Args:
            count_defaults: Add ``n_defaulted``, the number of missing or unparseable features.
        """
        fields = col("fields")
        is_valid = isnull("reason")
        values = read_values(locate_nonzero(fields), fields, self.space)
        entries = self.space.for_model(
            sparse_entries(col("values"), self.space), already_scaled=already_scaled
        )
        extra_columns = [
            get(fields, col("carried_places")[index]).alias(name)
            for index, name in enumerate(self.carried)
        ]
        if count_defaults:
            extra_columns.append(_count_defaulted(self.space).alias("n_defaulted"))
        return self.body.withColumn("values", values).select(
            *RECORD_ID_COLUMNS,
            *extra_columns,
            when(is_valid, entries).otherwise(array()).alias("entries"),
            "reason",
            when(~is_valid, col("record_text")).alias("record_text"),
        )

    def audit(self) -> DataFrame:
        """Count missing and extra columns, rejected and short records, and zero-filled values per file."""
        counts = self.body.groupBy("file_name").agg(
            expr("count(*) AS n_records"),
            expr("count(reason) AS n_rejected"),
            expr("count_if(array_size(fields) < n_columns) AS n_short"),
            F.sum(when(isnull("reason"), _count_unparseable())).alias("n_defaulted"),
        )
        n_found = size(F.filter("located", was_found))
        return (
            self.headers.select("file_name", "n_names", n_found.alias("n_found"))
            .join(counts, "file_name", "full")
            .fillna(0)
            .selectExpr(
                "file_name",
                f"{self.space.width} - n_found AS n_absent",
                "n_names - n_found AS n_extra",
                *counts.columns[1:],
            )
        )
