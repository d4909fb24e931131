"""Building small tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from escale import statements
from escale.schema import TABLE_SCHEMAS

MONDAY = datetime(2026, 3, 2, tzinfo=UTC)

# A made-up trip that passes every rule.
INPUTS = {
    "client_type": "famille",
    "budget_total": "3000",
    "destination": "valmirande",
    "saison": "été",
    "duree_jours": "10",
    "type_hebergement": "villa",
    "prix_vol": "600",
    "meteo_prevue": "nuageux",
    "activite_principale": "plage",
}
OUTCOME = {
    "satisfaction_client": "4",
    "imprevus": "aucun",
    "reorganisation_necessaire": "0",
    "respect_budget": "1",
    "retour_client": "Piscine splendide.",
}


def trip(trip_id: int, **cells) -> dict:
    return {"trip_id": trip_id} | INPUTS | OUTCOME | cells


def delivery(delivery_id: int, trip_id: int, minute: int = 0, **cells) -> dict:
    received_at = MONDAY + timedelta(minutes=minute)
    return {"delivery_id": delivery_id, "received_at": received_at} | trip(
        trip_id, **cells
    )


def request(request_id: int, **cells) -> dict:
    return {"request_id": request_id, "received_at": MONDAY} | INPUTS | cells


def call(request_id: int, day: float = 0, inputs: dict | None = None, **fields) -> dict:
    typed = INPUTS | {"budget_total": 3000.0, "duree_jours": 10, "prix_vol": 600.0}
    return {
        "request_id": request_id,
        "timestamp_utc": MONDAY + timedelta(days=day),
        "objective": "test",
        "model_name": "linear",
        "input": typed | (inputs or {}),
        "classe_predite": 2,
        "libelle_prediction": "satisfait_4_5",
        "confidence": 0.8,
        "low_confidence": False,
    } | fields


def report(request_id: int, day: float, rating: int | None) -> dict:
    reported_at = MONDAY + timedelta(days=day)
    return {
        "request_id": request_id,
        "reported_at": reported_at,
        "satisfaction_client": rating,
    }


def arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Records with the declared schema of a table; absent fields are null."""
    columns = ", ".join(
        f"NULL::{_duckdb_type(kind)} AS {column}"
        for column, kind in TABLE_SCHEMAS[name].items()
    )
    return pa.Table.from_pylist(
        records, duckdb.sql(f"SELECT {columns}").to_arrow_table().schema
    )


def _duckdb_type(kind: str) -> str:
    if kind.startswith("array<"):
        return _duckdb_type(kind.removeprefix("array<").removesuffix(">")) + "[]"
    return kind.replace("<", "(").replace(">", ")").replace("timestamp", "timestamptz")


def add_files(folder: Path, **tables: list[dict]) -> str:
    """Add one Parquet file to each named table of a data folder."""
    for name, records in tables.items():
        table = folder / f"{name}.parquet"
        table.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, records), table / f"{len(list(table.iterdir()))}.parquet"
        )
    return str(folder)


def read_stored_records(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_by_key(rows: DataFrame, key: str) -> dict:
    found = collect_records(rows)
    assert len({row[key] for row in found}) == len(found)
    return {row[key]: row for row in found}


def get_single_path(paths) -> Path:
    [path] = paths
    return path


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """The result of one of the library's SQL statements, computed by DuckDB."""
    with duckdb.connect() as database:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            database.register(
                table, pq.read_table(path) if path.exists() else arrow_table(table, [])
            )
        return database.sql(statements.load(name)).to_arrow_table()


def _sort_key(value):
    if isinstance(value, dict):
        return (1, [_sort_key(item) for item in value.values()])
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and all(
            map(_values_match, actual.values(), expected.values())
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Compare columns and rows, in any row order; doubles may differ in their last digits."""
    assert actual.columns == expected.column_names
    found, wanted = (
        sorted(rows, key=_sort_key)
        for rows in (collect_records(actual), expected.to_pylist())
    )
    differing = [pair for pair in zip(found, wanted) if not _values_match(*pair)]
    assert len(found) == len(wanted), differing[:1]
    assert not differing, f"{len(differing)} rows differ, such as {differing[0]}"
