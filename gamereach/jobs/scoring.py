"""Jobs that use a saved model. All state is loaded from the model folder; nothing is refitted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from gamereach.catalog import GAMES, Layout
from gamereach.functions.columns import quote_identifiers, quote_identifier
from gamereach.model.popularity import PopularityModel
from gamereach.operators.lookup import join_lookup
from gamereach.operators.profile import nan_to_null
from gamereach.operators.temporal import get_latest_rows
from gamereach.runtime import checkpoint, run_concurrently, repartition_small_input
from gamereach.sources.feature_csv import FeatureFiles
from gamereach.sources.records import read_records, get_rejected_records
from gamereach.sources.running import MergeOnReadTable
from gamereach.sources.versions import VersionedFolder

TOP_FEATURES = 20

_CHANGE_COLUMNS = ["fingerprint", "change_kind", "old_score"]
_CHANGE_KIND = """
    CASE
        WHEN fingerprint IS NULL THEN 'deleted'
        WHEN old_fingerprint IS NULL THEN 'inserted'
        WHEN old_fingerprint != fingerprint THEN 'updated'
        ELSE 'unchanged'
    END
"""


def top_features(
    spark: SparkSession, model_folder: str, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return a saved model's top features by importance. Does not require a catalog."""
    return PopularityModel.load(spark, model_folder).importances(spark, top_n)


def score_games(games: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Score raw catalog rows. Writes ``predictions``."""
    spark = games.sparkSession
    model = PopularityModel.load(spark, model_folder)
    with VersionedFolder(spark, output).publish() as version:
        return version.write(
            "predictions", model.score_games(repartition_small_input(games))
        )


def score_requests(requests: DataFrame, model_folder: str, output: str) -> DataFrame:
    """Score name-value requests and deduplicate by ``request_id``. Writes ``predictions``."""
    spark = requests.sparkSession
    model = PopularityModel.load(spark, model_folder)
    # Deduplicate after scoring to shuffle narrow rows instead of full payloads.
    scored = model.score_payloads(
        repartition_small_input(requests), ["request_id", "app_id"]
    )
    with VersionedFolder(spark, output).publish() as version:
        return version.write("predictions", scored.dropDuplicates(["request_id"]))


def score_feature_records(
    records: DataFrame,
    model_folder: str,
    output: str,
    *,
    already_scaled: bool = False,
    quoting: bool = False,
    any_spelling: bool = False,
    count_defaults: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Score feature file records, resolving columns by each file's header.

    Writes ``predictions`` and ``quarantine``, and returns the predictions.

    Args:
        already_scaled: Numeric features are already scaled, as in an exported feature table.
        quoting: Names and values may be quoted, as in an exported feature table.
        any_spelling: Ignore case, spaces and punctuation when matching non-indicator names.
        count_defaults: Add ``n_defaulted``, the number of features per record that defaulted to 0.
        carried: Passthrough columns, such as a key, to copy to the predictions as strings.
    """
    spark = records.sparkSession
    model = PopularityModel.load(spark, model_folder)
    files = FeatureFiles.of(
        records,
        model.space,
        quoting=quoting,
        any_spelling=any_spelling,
        carried=carried,
    )
    aligned = files.aligned(
        already_scaled=already_scaled, count_defaults=count_defaults
    )
    scored = checkpoint(model.score_entries(aligned))
    valid_df = scored.filter("reason IS NULL").drop("reason", "record_text")
    with VersionedFolder(spark, output).publish() as version:
        predictions, _ = run_concurrently(
            spark,
            lambda: version.write("predictions", valid_df),
            lambda: version.write("quarantine", get_rejected_records(scored)),
        )
    return predictions


def score_feature_files(
    spark: SparkSession,
    model_folder: str,
    path: str,
    output: str,
    *,
    quoting: bool = False,
    **options,
) -> DataFrame:
    """Run :func:`score_feature_records` with the given options on a CSV file, directory or glob."""
    records = read_records(spark, path, quoting=quoting)
    return score_feature_records(
        records, model_folder, output, quoting=quoting, **options
    )


def _with_fingerprint(catalog: DataFrame, layout: Layout) -> DataFrame:
    """Select each game's key and inputs, and add a hash of the inputs for change detection."""
    inputs = nan_to_null(
        catalog.selectExpr(*quote_identifiers([layout.key, *layout.inputs]))
    )
    # Adding 0 normalizes -0.0 to 0.0; they are numerically equal but serialize differently.
    fields_sql = ", ".join(
        (
            f"{quote_identifier(name)} + 0 AS {quote_identifier(name)}"
            if name in layout.measures
            else quote_identifier(name)
        )
        for name in layout.inputs
    )
    return inputs.withColumn(
        "fingerprint", expr(f"unhex(sha2(to_json(struct({fields_sql})), 256))")
    )


def _prediction_table(spark: SparkSession, output: str, key: str) -> MergeOnReadTable:
    def get_current_rows(df: DataFrame) -> DataFrame:
        return get_latest_rows(df, [key], ["run_no"]).filter("change_kind != 'deleted'")

    return MergeOnReadTable(spark, output, get_current_rows)


def read_predictions(
    spark: SparkSession, output: str, key: str = GAMES.key, run_no: int | None = None
) -> DataFrame:
    """Read the table maintained by :func:`update_predictions` as of a run (default: the latest).

    ``change_kind`` and ``old_score`` describe how that run changed each game.
    """
    table = _prediction_table(spark, output, key)
    run_no = table.n_batches - 1 if run_no is None else run_no
    is_from_earlier_run = col("run_no") < run_no
    return table.read(run_no).withColumns(
        {
            "change_kind": when(is_from_earlier_run, "unchanged").otherwise(
                col("change_kind")
            ),
            "old_score": when(is_from_earlier_run, col("score")).otherwise(
                col("old_score")
            ),
        }
    )


def _changes(stored: DataFrame, games: DataFrame, model: PopularityModel) -> DataFrame:
    """Return the key, ``change_kind`` and ``old_score`` of games to insert, rescore or delete."""
    key = model.preparation.layout.key
    previous = stored.selectExpr(
        quote_identifier(key),
        "fingerprint AS old_fingerprint",
        "score AS old_score",
        "scored_by",
    )
    return checkpoint(
        games.select(quote_identifier(key), "fingerprint")
        .join(previous, key, "full")
        .withColumn("change_kind", expr(_CHANGE_KIND))
        .filter(
            (col("change_kind") != "unchanged") | (col("scored_by") != model.forest.uid)
        )
        .select(quote_identifier(key), "change_kind", "old_score")
    )


def update_predictions(
    catalog: DataFrame, model_folder: str, output: str, run_id: str | None = None
) -> DataFrame:
    """Incrementally sync stored predictions with a catalog, scoring and writing only the changes.

    The first run scores every game. Later runs score inserted and updated games, and delete games
    that are no longer in the catalog. If the model has changed since the last run, all games are
    rescored. Returns the result of :func:`read_predictions`.

    Args:
        run_id: Idempotency key, such as the run date. If a run with this ID has already completed,
            its table is returned without rerunning it. Without an ID, a run that finds no changes
            is treated as a retry of the previous run.
    """
    spark = catalog.sparkSession
    model = PopularityModel.load(spark, model_folder)
    key = model.preparation.layout.key
    table = _prediction_table(spark, output, key)
    if run_id is not None and (completed_run_no := table.find(run_id)) is not None:
        return read_predictions(spark, output, key, completed_run_no)

    games = _with_fingerprint(
        repartition_small_input(catalog), model.preparation.layout
    )
    run_no = table.n_batches
    if run_no == 0:
        inserts = games.selectExpr(
            "*", "'inserted' AS change_kind", "double(NULL) AS old_score"
        )
        batch_df = model.score_games(inserts, _CHANGE_COLUMNS)
    else:
        changes = _changes(table.read(), games, model)
        if run_id is None and changes.isEmpty():
            return read_predictions(spark, output, key)
        upserts = join_lookup(games, changes, [key], "inner", spread_by=key)
        batch_df = model.score_games(upserts, _CHANGE_COLUMNS).unionByName(
            changes.filter("change_kind = 'deleted'"), allowMissingColumns=True
        )
    lineage_columns = {"run_no": lit(run_no), "scored_by": lit(model.forest.uid)}
    table.add(run_no, batch_df.withColumns(lineage_columns), label=run_id)
    return read_predictions(spark, output, key)
