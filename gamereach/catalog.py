"""Game catalog schema and the role of each column in the model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


@dataclass(frozen=True)
class Layout:
    """A table's schema and column roles. Measures and flags are derived from the column types.

    Attributes:
        columns: Mapping of column name to Spark SQL type, in table order.
        key: Primary key column. Never used as a feature.
        target: String column with the class label to predict.
        descriptive: Free-text, address and name columns, which the model ignores.
        dates: Date string columns. Each produces year, month and day features.
        date_forms: Accepted date formats.
        indicator_lists: Comma-separated list columns to multi-hot encode, mapped to the name
            prefix of their indicator features.
        counted_lists: Comma-separated list columns encoded only as a distinct token count,
            mapped to the name of that feature.
        spellings: Source header names, where they differ from column names. Also used for features.
    """

    columns: Mapping[str, str]
    key: str
    target: str
    descriptive: Sequence[str] = ()
    dates: Sequence[str] = ()
    date_forms: Sequence[str] = ("full",)
    indicator_lists: Mapping[str, str] = field(default_factory=dict)
    counted_lists: Mapping[str, str] = field(default_factory=dict)
    spellings: Mapping[str, str] = field(default_factory=dict)

    def spelling(self, column: str) -> str:
        return self.spellings.get(column, column)

    @property
    def model_columns(self) -> list[str]:
        """All columns except the key and the descriptive columns."""
        return [
            name
            for name in self.columns
            if name != self.key and name not in self.descriptive
        ]

    @property
    def inputs(self) -> list[str]:
        """Model columns excluding the target."""
        return [name for name in self.model_columns if name != self.target]

    @property
    def measures(self) -> list[str]:
        return [name for name in self.inputs if self.columns[name] in NUMERIC_TYPES]

    @property
    def flags(self) -> list[str]:
        return [name for name in self.inputs if self.columns[name] == "boolean"]

    @property
    def lists(self) -> list[str]:
        return [*self.indicator_lists, *self.counted_lists]

    @property
    def numeric_sources(self) -> list[str]:
        """Input columns that produce numeric features."""
        return [*self.measures, *self.counted_lists]

    @property
    def categorical_sources(self) -> list[str]:
        """Input columns that produce categorical features."""
        return [*self.flags, *self.indicator_lists, *self.dates]

    def with_inputs(self, names: Iterable[str]) -> Layout:
        """Return a layout restricted to the key, the target and the given input columns."""
        selected_columns = {self.key, self.target, *names}

        def filter_selected(mapping: Mapping[str, str]) -> dict[str, str]:
            return {
                name: value
                for name, value in mapping.items()
                if name in selected_columns
            }

        return replace(
            self,
            columns=filter_selected(self.columns),
            descriptive=(),
            dates=[name for name in self.dates if name in selected_columns],
            indicator_lists=filter_selected(self.indicator_lists),
            counted_lists=filter_selected(self.counted_lists),
        )

    def require(self, df: DataFrame, names: Iterable[str] | None = None) -> None:
        """Raise ``SchemaError`` if a named column (default: all) is missing or mistyped."""
        actual_types = dict(df.dtypes)
        errors = [
            (
                f"{name} is {actual_types[name]}, not {self.columns[name]}"
                if name in actual_types
                else f"{name} is absent"
            )
            for name in (self.columns if names is None else names)
            if actual_types.get(name) != self.columns[name]
        ]
        if errors:
            raise SchemaError("The table does not fit the layout: " + "; ".join(errors))


GAMES = Layout(
    columns={
        "app_id": "bigint",
        "game_name": "string",
        "release_date": "string",
        "estimated_owners": "string",
        "peak_ccu": "bigint",
        "required_age": "bigint",
        "price": "double",
        "dlc_count": "bigint",
        "about_the_game": "string",
        "supported_languages": "string",
        "full_audio_languages": "string",
        "reviews": "string",
        "header_image": "string",
        "website": "string",
        "support_url": "string",
        "support_email": "string",
        "windows": "boolean",
        "mac": "boolean",
        "linux": "boolean",
        "metacritic_score": "bigint",
        "metacritic_url": "string",
        "user_score": "bigint",
        "positive": "bigint",
        "negative": "bigint",
        "score_rank": "bigint",
        "achievements": "bigint",
        "recommendations": "bigint",
        "notes": "string",
        "average_playtime_forever": "bigint",
        "average_playtime_two_weeks": "bigint",
        "median_playtime_forever": "bigint",
        "median_playtime_two_weeks": "bigint",
        "developers": "string",
        "publishers": "string",
        "categories": "string",
        "genres": "string",
        "tags": "string",
        "screenshots": "string",
        "movies": "string",
    },
    key="app_id",
    target="estimated_owners",
    descriptive=(
        "game_name",
        "about_the_game",
        "reviews",
        "header_image",
        "website",
        "support_url",
        "support_email",
        "metacritic_url",
        "notes",
        "developers",
        "publishers",
        "screenshots",
        "movies",
    ),
    dates=("release_date",),
    indicator_lists={"categories": "Category", "tags": "Tag", "genres": "Genre"},
    counted_lists={
        "full_audio_languages": "Num_Audio_Languages",
        "supported_languages": "Num_Supported_Languages",
    },
)

# The catalog layout with the header names used in the store's exports.
STORE = replace(
    GAMES,
    spellings={name: name.replace("_", " ").capitalize() for name in GAMES.columns}
    | {
        "app_id": "AppID",
        "game_name": "Name",
        "peak_ccu": "Peak CCU",
        "dlc_count": "DLC count",
    },
)

# Feature name prefixes for all five list columns, used when languages are also multi-hot encoded.
LIST_PREFIXES = {
    **GAMES.indicator_lists,
    "full_audio_languages": "Audio",
    "supported_languages": "Lang",
}

# Numeric columns that are known before a game is released.
PRELAUNCH_MEASURES = ("required_age", "price", "achievements")
