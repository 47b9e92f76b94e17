"""Encode raw catalog rows as imputed, unscaled feature columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gamereach.catalog import Layout
from gamereach.functions.columns import quote_identifiers, quote_identifier
from gamereach.functions.dates import DATE_PARTS, date_parts, parse_date
from gamereach.functions.tokens import token_count, tokens
from gamereach.model.features import DATE_PART, FLAG, INDICATOR, NUMERIC, Feature
from gamereach.operators.impute import fill_numbers, fill_values, fit_medians, fit_modes
from gamereach.operators.profile import MAX_MISSING_FRACTION, is_too_sparse
from gamereach.operators.reshape import unpivot_columns
from gamereach.operators.vocabulary import explode_token_arrays, indicator_name
from gamereach.runtime import run_concurrently


def _with_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str]
) -> DataFrame:
    return df.withColumns(
        {name: parse_date(col(quote_identifier(name)), formats) for name in columns}
    )


@dataclass(frozen=True)
class Encoder:
    """Imputes missing values and derives features using statistics from the training data.

    Attributes:
        fills: The imputation value for each source column: the median for measures, otherwise
            the mode as a string. Columns with too many missing values are omitted.
    """

    layout: Layout
    fills: Mapping[str, float | str]

    @classmethod
    def fit(
        cls,
        games: DataFrame,
        layout: Layout,
        max_missing_fraction: float = MAX_MISSING_FRACTION,
    ) -> Encoder:
        """Fit imputation values. Unparseable dates are imputed but don't count toward sparsity."""
        parsed_df = _with_dates(games, layout.dates, layout.date_forms)
        count_exprs = [
            "count(*)",
            *[f"count({quote_identifier(name)})" for name in layout.dates],
        ]
        medians, modes, (n_rows, *n_dates) = run_concurrently(
            games.sparkSession,
            lambda: fit_medians(games, layout.measures),
            lambda: fit_modes(parsed_df, [*layout.flags, *layout.lists, *layout.dates]),
            lambda: games.selectExpr(*count_exprs).first(),
        )
        n_present = (
            medians.n_present | modes.n_present | dict(zip(layout.dates, n_dates))
        )
        fills = {
            name: fill
            for name, fill in (medians.values | modes.values).items()
            if fill is not None
            and not is_too_sparse(
                n_rows - n_present[name], n_rows, max_missing_fraction
            )
        }
        return cls(layout, fills)

    @property
    def blocks(self) -> list[Feature]:
        """The ordered features, with each list's indicators as one block named by their prefix."""
        layout = self.layout
        kinds = dict.fromkeys(layout.measures, NUMERIC) | dict.fromkeys(
            layout.flags, FLAG
        )
        blocks = [
            *[
                Feature(name, kinds[name], name)
                for name in layout.inputs
                if name in kinds
            ],
            *[
                Feature(prefix, INDICATOR, name)
                for name, prefix in layout.indicator_lists.items()
            ],
            *[
                Feature(count_col, NUMERIC, name)
                for name, count_col in layout.counted_lists.items()
            ],
            *[
                Feature(f"{name}_{part}", DATE_PART, name)
                for name in layout.dates
                for part in DATE_PARTS
            ],
        ]
        return [block for block in blocks if block.source_column in self.fills]

    @property
    def spellings(self) -> dict[str, str]:
        """The external name of each encoded column that is named after its source column."""
        return {
            name: self.layout.spelling(source) + name.removeprefix(source)
            for name, _, source in self.blocks
            if source in self.layout.spellings and source not in self.layout.lists
        }

    def names_of(self, *kinds: str) -> list[str]:
        return [block.name for block in self.blocks if block.kind in kinds]

    @property
    def prefixes(self) -> dict[str, str]:
        """The indicator prefix of each multi-hot encoded list column."""
        return {
            block.source_column: block.name
            for block in self.blocks
            if block.kind == INDICATOR
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Produce one column per scalar feature and one token array per indicator list."""
        layout = self.layout
        measures = self.layout.measures
        date_cols = [name for name in layout.dates if name in self.fills]
        medians = {name: fill for name, fill in self.fills.items() if name in measures}
        modes = {
            name: fill for name, fill in self.fills.items() if name not in measures
        }
        parsed_df = _with_dates(df, date_cols, layout.date_forms)

        derived_cols = {name: tokens(quote_identifier(name)) for name in self.prefixes}
        for name, count_col in layout.counted_lists.items():
            if name in self.fills:
                derived_cols[count_col] = token_count(quote_identifier(name))
        for name in date_cols:
            derived_cols |= date_parts(quote_identifier(name), name)
        return fill_values(fill_numbers(parsed_df, medians), modes).withColumns(
            derived_cols
        )

    def long_form(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Unpivot features to long format, omitting zero indicators. Requires no vocabulary."""
        encoded_df = self.transform(df)
        scalars_df = unpivot_columns(
            encoded_df,
            self.names_of(NUMERIC, FLAG, DATE_PART),
            "feature",
            id_cols,
            "double",
        )
        indicators_df = explode_token_arrays(
            encoded_df, list(self.prefixes), id_cols
        ).select(
            *quote_identifiers(id_cols),
            indicator_name(self.prefixes).alias("feature"),
            expr("1D AS value"),
        )
        return scalars_df.unionByName(indicators_df).withColumnRenamed(
            "value", "feature_value"
        )
