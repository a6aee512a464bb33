"""Document scoring with a weight table of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_zip,
    col,
    concat,
    inline,
    transform,
    when,
    zip_with,
)

from tallygrad.functions.numeric import sigmoid
from tallygrad.functions.vectors import build_array, literal_array
from tallygrad.operators.corpus import with_buckets
from tallygrad.operators.labels import LabelSet, pivot_labels
from tallygrad.operators.linear import sum_feature_weights
from tallygrad.operators.logistic.settings import N_BUCKETS
from tallygrad.plans.scratch import materialize

# Each weight is split into a multiple of 1 / _GRID_STEPS and a remainder. Both have few enough digits to sum
# without rounding error, so margins are independent of token order and weights that cancel give exactly 0.
_GRID_STEPS = 1 << 32


class RegressionScorer:
    """Scores documents using a weight table pivoted to one row per bucket, with a weight for each label.

    Documents must have a `tokens` column. The other columns must uniquely identify a row and are passed through.
    """

    def __init__(
        self, weights: DataFrame, labels: LabelSet, n_buckets: int = N_BUCKETS
    ):
        self.labels, self.n_buckets = labels, n_buckets
        vectors = pivot_labels(weights, ["bucket_no"], "label", "weight", labels.names)
        rounded = f"rint(weight[{{k}}] * {_GRID_STEPS}) / {_GRID_STEPS}"
        parts = concat(
            build_array(len(labels), rounded),
            build_array(len(labels), f"weight[{{k}}] - {rounded}"),
        )
        self._vectors = materialize(
            vectors.select(col("bucket_no").alias("feature"), parts.alias("weights"))
        )

    def bucket_margins(self, documents: DataFrame) -> DataFrame:
        """Compute `margins` for documents whose tokens are already hashed into `features`."""
        width = len(self.labels)
        sums = sum_feature_weights(documents, self._vectors, 2 * width)
        margins = zip_with(
            F.slice("weights", 1, width),
            F.slice("weights", width + 1, width),
            lambda a, b: a + b,
        )
        return sums.withColumn("margins", margins).drop("weights")

    def margins(self, documents: DataFrame) -> DataFrame:
        """Replace `tokens` with `margins`, the sum of the tokens' bucket weights for each label."""
        return self.bucket_margins(with_buckets(documents, self.n_buckets))

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return one prediction row per document and label. See `explode_by_label`."""
        return explode_by_label(self.margins(documents), self.labels)

    def tag(self, documents: DataFrame) -> DataFrame:
        """Replace `tokens` with `predicted` (labels with probability > 0.5, in print order) and `top_probability`."""
        indices = literal_array(
            map(self.labels.names.index, self.labels.print_order), "int"
        )
        predicted = transform(
            indices,
            lambda i: when(sigmoid(col("margins")[i]) > 0.5, self.labels.as_array()[i]),
        )
        tags = {
            "predicted": array_join(predicted, ","),
            "top_probability": sigmoid(array_max("margins")),
        }
        return self.margins(documents).withColumns(tags).drop("margins")


def explode_by_label(scored: DataFrame, labels: LabelSet) -> DataFrame:
    """Explode `margins` into `label`, `margin` and `probability` rows, with each label's target `y` if present."""
    arrays = [labels.as_array().alias("label"), col("margins").alias("margin")]
    if "y" in scored.columns:
        arrays.append(col("y"))
    exploded = scored.select(
        *scored.drop("margins", "y").columns, inline(arrays_zip(*arrays))
    )
    return exploded.withColumn("probability", sigmoid("margin"))
