"""Builders for small test documents, DataFrames and data directories."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.sources.dataset import TABLE_SCHEMAS


def sale(oid: int, **fields) -> dict:
    """Build a valid sale document, with optional field overrides."""
    defaults = dict(
        id=f"s{oid}",
        product="Desk",
        quantity=1,
        price=10.0,
        date="2024-01-15",
        customer_id="c1",
    )
    return {"oid": oid, **defaults, "created_at": datetime(2024, 1, 15), **fields}


def customer(oid: int, **fields) -> dict:
    """Build a valid document for a fictional customer, with optional field overrides."""
    defaults = {
        "id": f"c{oid}",
        "name": f"Buyer {oid}",
        "email": f"buyer{oid}@shop.example",
        "city": "Lille",
        "age": 30,
    }
    return {"oid": oid, **defaults, "created_at": datetime(2024, 1, 1), **fields}


def make_arrow_table(rows: Iterable[dict | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_sales_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.SALE_DOCUMENT)


def make_customers_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, schemas.CUSTOMER_DOCUMENT)


def append_parquet_file(
    data_dir: Path, table: str, rows: Iterable[dict | Sequence]
) -> Path:
    """Append a Parquet part file to a table in ``data_dir``."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table]), path)
    return path


def write_data_folder(data_dir: Path, **tables: Sequence) -> str:
    """Write each table to ``data_dir`` as two part files. Tables that are not supplied are written empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        append_parquet_file(data_dir, name, rows[::2])
        append_parquet_file(data_dir, name, rows[1::2])
    return str(data_dir)


def get_part_file_mtimes(directory) -> dict[Path, int]:
    """Return the modification time of every part file under ``directory``, recursively."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def get_rewritten_partitions(table_dir, job) -> set[str]:
    """Run ``job`` and return the table's data and state partitions with added, removed or modified files."""
    before = get_part_file_mtimes(table_dir)
    job()
    changed = (
        path.relative_to(table_dir).parts
        for path, _ in before.items() ^ get_part_file_mtimes(table_dir).items()
    )
    return {
        f"{subdir}/{partition}"
        for subdir, partition, *_ in changed
        if not subdir.startswith("ledger")
    }


def read_part_files(directory) -> list[str]:
    return [path.read_text() for path in sorted(Path(directory).glob("part-*"))]


def write_files(root, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
