"""Client queries: name sanitization, enrichment, folder matching and entity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from billmill.functions.dates import parse_date
from billmill.jobs.scoring import FolderRecommender
from billmill.operators import clients
from billmill.operators.folder_match import MATCH_THRESHOLD, match_folders
from billmill.operators.orders import LINE_KEY, filter_valid_orders
from billmill.operators.similar_names import find_similar_name_pairs
from billmill.operators.weighted_match import match_folders_weighted
from billmill.schema import TIME
from billmill.sources.inputs import read_input, read_inputs
from billmill.workspace import resolve_output_folder


def sanitize_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client name with four sanitized variants for use in file and folder names.

    ``file_form`` is used for order reports, ``ascii_form`` for ASCII-only outputs, ``folder_form``
    for client archive folders and ``report_form`` for consolidated reports.
    """
    names = clients.get_client_names(
        *read_inputs(spark, data_dir, "extract_lines", "report_lines")
    )
    return clients.with_sanitized_names(names)


def client_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with the latest record from the client register.

    Name, tax id and email are filled only where the value is missing or a placeholder. No line with
    a valid order number is dropped or duplicated, and ``record_id`` identifies the record used.
    """
    lines, register = read_inputs(spark, data_dir, "extract_lines", "client_register")
    enriched = clients.enrich_client_data(filter_valid_orders(lines), register)
    return enriched.select(
        *LINE_KEY, "order_number", "record_id", *clients.REGISTERED_FIELDS
    )


def client_data_on_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the client register as of the order's issue date.

    An order billed months late must use the name and tax id in effect when it was issued. These are
    null if the line's date cannot be parsed or precedes its branch's first register record.
    """
    lines, register = read_inputs(spark, data_dir, "extract_lines", "client_register")
    dated_lines = filter_valid_orders(lines).withColumn(
        "issued_on", parse_date("emissao_pedido")
    )
    return clients.join_register_as_of(dated_lines, "issued_on", register).select(
        *LINE_KEY, "order_number", "issued_on", "entry.*"
    )


def client_folder_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct clients whose names map to the same folder, which would merge their reports.

    Returns one row per colliding folder and client code, with the code's line count and the folder's client count.
    """
    return clients.find_folder_collisions(read_input(spark, data_dir, "extract_lines"))


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related client codes into connected components so that their reports can be consolidated.

    Two codes are linked if their client or billing tax ids identify the same company, and links are
    transitive. Returns each code with its group's minimum code and size.
    """
    return clients.group_clients_by_tax_id(read_input(spark, data_dir, "extract_lines"))


def fuzzy_client_match(
    spark: SparkSession, data_dir: str, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Match each client name to the closest archive folder by edit distance, or derive a new folder name.

    Matching ignores case and accents. Scores range from 0 to 100, ``matched`` requires a score of
    at least ``threshold``, and ties are broken by folder name in ascending order.
    """
    lines, folders = read_inputs(spark, data_dir, "extract_lines", "client_folders")
    return match_folders(clients.get_client_names(lines), folders, threshold)


def fuzzy_weighted_match(
    spark: SparkSession, data_dir: str, threshold: int = MATCH_THRESHOLD
) -> DataFrame:
    """Match each client name to the closest archive folder, allowing partial matches and reordered words.

    Unlike edit distance, this matches ``ALFA OBRAS LTDA`` to the folder ``ALFA``. The output
    columns are the same as for :func:`fuzzy_client_match`.
    """
    lines, folders = read_inputs(spark, data_dir, "extract_lines", "client_folders")
    return match_folders_weighted(clients.get_client_names(lines), folders, threshold)


def near_duplicate_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate client names that probably split one client's reports across two folders.

    Names from extracts and the register are compared ignoring case and accents. Returns every pair
    whose edit distance is at most 10% of the longer name's length, with its score.
    """
    return find_similar_name_pairs(
        clients.get_client_names(
            *read_inputs(spark, data_dir, "extract_lines", "client_register")
        )
    )


def folder_match_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: date = date(2024, 6, 1),
) -> DataFrame:
    """Train a model on analysts' folder choices to predict a client's folder, even when the names are unrelated.

    Trains on choices made before ``held_out_from`` and returns predictions for the holdout set from
    that date on. Writes ``filing_model`` for later runs, ``filing_predictions``, and
    ``filing_accuracy``, which is measured on the holdout rows with a known folder.
    """
    choices, folders = read_inputs(spark, data_dir, "folder_choices", "client_folders")
    is_holdout = col("filed_at") >= lit(held_out_from.isoformat()).cast(TIME)
    recommender = FolderRecommender(spark, resolve_output_folder(spark, output))
    recommender.train(choices.filter(~is_holdout), folders)
    return recommender.evaluate(choices.filter(is_holdout)).select(
        "choice_id", "client_name", "predicted_folder_id"
    )
