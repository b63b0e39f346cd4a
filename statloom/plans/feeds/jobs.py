"""Feed jobs. Malformed documents are quarantined in a separate output and never fail the job."""

from __future__ import annotations

from pyspark.sql import SparkSession

from statloom.plans.feeds import inputs, large_export, prices, themes
from statloom.sources.outputs import Outputs, Tables
from statloom.workspace import materialize


def summarise_prices(spark: SparkSession, data_dir: str, out_dir: str) -> Tables:
    """Parse the saved price responses into a daily history and its yearly summary."""
    outputs = Outputs(spark, out_dir)
    responses = materialize(inputs.price_responses(spark, data_dir))
    history = outputs.publish(
        "history", prices.daily_prices(responses).drop("saved_at")
    )
    other_tables = {
        "summary": prices.yearly_summary(history),
        "unreadable": prices.unreadable_responses(responses),
    }
    return {"history": history} | outputs.publish_all(other_tables)


def summarise_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    file_format: str = "parquet",
    k: int = 10,
) -> Tables:
    """Rank project themes and countries from the saved documents or a directory of JSON array files."""
    exports = inputs.project_exports(spark, data_dir, file_format)
    return Outputs(spark, out_dir).publish_all(
        {
            "themes": themes.fill_theme_names(exports),
            "top_themes": themes.leading_themes(exports, k),
            "top_countries": themes.top_countries(exports, k),
            "unreadable": themes.unreadable_exports(exports),
        }
    )


def load_large_export(
    spark: SparkSession, path: str, out_dir: str, layout: str = "array"
) -> Tables:
    """Load a project export of any size into a typed table. `layout` is "array" (JSON array) or "lines" (JSON Lines)."""
    readers = {
        "projects": large_export.read_projects,
        "unreadable": large_export.unreadable_records,
    }
    return Outputs(spark, out_dir).publish_all(
        {name: read(spark, path, layout) for name, read in readers.items()}
    )
