"""Parse, score and hash uploaded CSV files, each stored as a single string value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from escale.functions.literals import array, literals
from escale.operators.frames import (
    aggregate,
    with_columns_evaluated_once,
    join_key_aggregate,
    shuffle_partitions,
    union_all,
    with_columns,
)
from escale.operators.scoring import Scorer, with_prediction
from escale.operators.validation import validate
from escale.schema import INPUTS
from escale.sources.workspace import checkpoint

# A cell is an optional quoted part, which may contain commas, line breaks and doubled quotes, then
# anything up to a comma or line end. Possessive quantifiers avoid a stack overflow on long cells.
_CELL_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_RECORDS_PER_BLOCK = 256

PREDICTION_COLUMNS = ("classe_predite", "libelle_prediction", "confidence")


def _split_cells_expr(line: str) -> str:
    return f"regexp_extract_all(',' || {line}, r',({_CELL_PATTERN})', 1)"


def _parse_cell_expr(cell: str) -> str:
    unquoted = f"""replace(substring({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""CASE WHEN {cell} IN ('', '""') THEN NULL
        WHEN startswith({cell}, '"') AND endswith({cell}, '"') THEN {unquoted} ELSE {cell} END"""


def with_header(uploads_df: DataFrame) -> DataFrame:
    """Add each file's column names as `header` and any absent required columns as `missing`."""
    text_without_bom = r"regexp_replace(csv_text, r'\A\x{FEFF}', '')"
    first_line = f"regexp_extract(csv_text, r'{_RECORD_PATTERN}', 0)"
    header_df = with_columns(
        with_columns(uploads_df, csv_text=text_without_bom),
        header=f"transform({_split_cells_expr(first_line)}, cell -> {_parse_cell_expr('cell')})",
    )
    return with_columns(
        with_columns_evaluated_once(header_df, "header"),
        missing=f"array_except(array({literals(INPUTS)}), header)",
    )


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Parse the nine input columns of each data record, with a zero-based index in `ligne`.

    Only line splitting happens before the shuffle. Lines are then repartitioned in blocks,
    so that a large file is not parsed and scored by a single task.
    """
    column_indices = array(
        f"int(array_position(header, '{name}')) - 1" for name in INPUTS
    )
    lines_df = (
        with_columns(files_df, places=column_indices)
        .selectExpr(
            "upload_id",
            "places",
            f"posexplode(regexp_extract_all(csv_text, r'{_RECORD_PATTERN}', 0)) AS (place, line)",
        )
        .filter("place > 0")
        .repartition(
            shuffle_partitions(files_df),
            "upload_id",
            expr(f"place DIV {_RECORDS_PER_BLOCK}"),
        )
    )
    return with_columns(lines_df, cells=_split_cells_expr("line")).selectExpr(
        "upload_id",
        "place - 1L AS ligne",
        *(
            f"{_parse_cell_expr(f'get(cells, places[{i}])')} AS {name}"
            for i, name in enumerate(INPUTS)
        ),
    )


def score_files(uploads_df: DataFrame, model: Scorer) -> DataFrame:
    """Return each record with its inputs, validation `errors` and, if valid, its prediction.

    A file missing required columns yields one row instead, with `ligne` -1 and `missing_columns`.
    """
    files_df = with_header(uploads_df)
    scored_df = with_prediction(
        validate(parse_csv_records(files_df.filter("size(missing) = 0"))), model
    ).selectExpr(
        "upload_id",
        "ligne",
        *INPUTS,
        "errors",
        *(f"if(accepted, {name}, NULL) AS {name}" for name in PREDICTION_COLUMNS),
    )
    invalid_files_df = files_df.filter("size(missing) > 0").selectExpr(
        "upload_id",
        "-1L AS ligne",
        "array('colonnes_manquantes') AS errors",
        "missing AS missing_columns",
    )
    return union_all([scored_df, invalid_files_df])


def compute_file_digests(uploads_df: DataFrame) -> DataFrame:
    """Compute each file's SHA-256, size and the ID of the first upload with identical content."""
    digests_df = checkpoint(
        uploads_df.selectExpr(
            "upload_id",
            "sha2(csv_text, 256) AS sha256",
            "bigint(octet_length(csv_text)) AS size_bytes",
        )
    )
    first_seen_df = aggregate(digests_df, ["sha256"], first_upload_id="min(upload_id)")
    return join_key_aggregate(digests_df, first_seen_df, "sha256").select(
        *digests_df.columns, "first_upload_id"
    )
