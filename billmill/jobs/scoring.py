"""Persisted models and Bloom filters. Each is built once, saved to a table and reused by later runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from billmill.models.filing import filing_accuracy, predict_folders, train_filing_model
from billmill.models.prices import flag_price_outliers, price_errors, train_price_model
from billmill.operators.digest import build_bloom_filter, screen
from billmill.operators.orders import LINE_KEY, get_order_numbers
from billmill.sources.layout import TableLayout
from billmill.sources.tables import Table
from billmill.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


class FolderRecommender:
    """Suggests archive folders for client names. Stores ``filing_model`` and its latest results in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.model = Table(spark, f"{folder}/filing_model")
        self.predictions = Table(spark, f"{folder}/filing_predictions")
        self.accuracy = Table(spark, f"{folder}/filing_accuracy")

    def train(self, training_df: DataFrame, folders: DataFrame) -> None:
        """Train on the analysts' folder choices in ``training_df`` and overwrite the saved model."""
        self.model.replace(train_filing_model(training_df, folders))

    def suggest(self, df: DataFrame) -> DataFrame:
        """Add the saved model's ``predicted_folder_id`` for each row's ``client_name``."""
        return predict_folders(df, self.model.read())

    def evaluate(self, holdout_df: DataFrame) -> DataFrame:
        """Write and return predictions for the held-out folder choices, and report their accuracy."""
        predictions = self.predictions.replace(
            self.suggest(holdout_df.filter(col("client_name").isNotNull()))
        )
        log.info(
            "filing model: %s",
            self.accuracy.replace(filing_accuracy(predictions)).first(),
        )
        return predictions


class PriceAnomalyDetector:
    """Flags unit price outliers. Stores ``price_model`` and its latest results in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.model = Table(spark, f"{folder}/price_model")
        self.checks = Table(spark, f"{folder}/price_checks")
        self.errors = Table(spark, f"{folder}/price_errors")

    def train(self, ledger: DataFrame) -> None:
        """Train on the ledger and overwrite the saved model."""
        self.model.replace(train_price_model(ledger))

    def check(self, lines: DataFrame) -> DataFrame:
        """Write and return the outlier flag for each priced line, and report the model's median relative error."""
        scored = flag_price_outliers(lines, self.model.read())
        scored = self.checks.replace(
            scored.select(*LINE_KEY, "price", "expected_price", "suspect")
        )
        log.info("price model: %s", self.errors.replace(price_errors(scored)).first())
        return scored


class OrderDigest:
    """A Bloom filter that detects most new orders without a ledger scan. Stored as ``order_digest`` in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark, f"{folder}/order_digest", layout=TableLayout(blobs=["bits"])
        )

    def build(self, ledger: DataFrame) -> None:
        """Rebuild the saved Bloom filter from the ledger's current order numbers."""
        order_numbers, metrics = materialize_with_metrics(
            get_order_numbers(ledger), "stored-orders", orders=count("*")
        )
        self.table.replace(build_bloom_filter(order_numbers, metrics["orders"]))

    def screen(self, lines: DataFrame) -> DataFrame:
        """Return each ``order_number`` with ``maybe_stored``; false means it was not in the ledger at build time."""
        return screen(get_order_numbers(lines), self.table.read())
