"""Input loaders and output formatters shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from lodesift.functions.itemsets import joined
from lodesift.operators.activity import build_user_baskets
from lodesift.operators.ratings import RatingMatrix
from lodesift.scale.scratch import new_scratch_path
from lodesift.sources.results import Run
from lodesift.sources.tables import load_table, load_repartitioned


def load_rating_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each active user's rated items from ``ratings``, excluding rare items."""
    return build_user_baskets(load_table(spark, data_dir, "ratings"))


def load_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Load the mean-centred latest ``ratings`` of active users, excluding rare items."""
    return RatingMatrix.of_history(load_table(spark, data_dir, "ratings"))


def load_rating_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw ``rating_lines`` table."""
    return load_repartitioned(spark, data_dir, "rating_lines").select(
        "file_name", "line_no", "line_text"
    )


def create_scratch_run(spark: SparkSession, input_name: str) -> Run:
    """Create a run with temporary, session-scoped outputs. Call a job directly to persist them."""
    return Run.start(new_scratch_path(spark), input_name)


def format_itemsets(itemsets: DataFrame) -> DataFrame:
    """Format the ``items`` column as a comma-separated string."""
    return itemsets.withColumn("items", joined("items"))


def format_baskets(baskets: DataFrame) -> DataFrame:
    """Format ``items`` as a comma-separated string and append the item count ``n_items``."""
    return format_itemsets(baskets.withColumn("n_items", size("items")))


def format_rules(rules: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, then each rule as text with its support, confidence and interest."""
    metric_cols = ("support", "confidence", "interest")
    return rules.select(*leading_cols, joined("antecedent"), "consequent", *metric_cols)
