"""Writer for the score format: one line of comma-separated `label<TAB>probability` pairs per document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, transform

from tallygrad.functions.numeric import sigmoid
from tallygrad.operators.labels import LabelSet
from tallygrad.sources.filesystem import Location, publishing


def write_score_files(
    scored: DataFrame, labels: LabelSet, order: Sequence[str], folder: Location
) -> None:
    """Write the `margins` column as probabilities. Reading the files in name order yields rows sorted by `order`.

    The sort scans its input twice, so `scored` should be materialized.
    """
    probabilities = scored.orderBy(*order).select(
        transform("margins", sigmoid).cast("array<string>").alias("p")
    )
    pairs = [
        concat(lit(f"{label}\t"), col("p")[labels.names.index(label)])
        for label in labels.print_order
    ]
    with publishing(scored.sparkSession, folder) as staging:
        probabilities.select(concat_ws(",", *pairs)).write.text(str(staging))
