"""Build small input tables from rows that specify only the columns a test needs."""

from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stowage.sources import schemas

DAY = date(2017, 2, 28)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def replica(site="T2_A", dataset="/p/c/RAW", block="b", size=1, day=DAY, **others):
    row = {
        "snapshot_date": day,
        "site": site,
        "dataset": dataset,
        "block_name": block,
        "size": size,
    }
    return schemas.REPLICAS, {
        **row,
        "loaded_at": datetime.combine(day, time(23)),
        **others,
    }


def dataset(dataset_id, name="/p/c/RAW", inst="GLOBAL", access_type_id=1, **others):
    row = {
        "dataset_id": dataset_id,
        "dataset": name,
        "inst": inst,
        "access_type_id": access_type_id,
    }
    return schemas.DATASETS, {**row, **others}


def block(block_id, dataset_id=1, inst="GLOBAL", **others):
    return schemas.BLOCKS, {
        "block_id": block_id,
        "dataset_id": dataset_id,
        "inst": inst,
        **others,
    }


def file(file_id, dataset_id=1, size=1, inst="GLOBAL", **others):
    return schemas.FILES, {
        "file_id": file_id,
        "dataset_id": dataset_id,
        "size": size,
        "inst": inst,
        **others,
    }


def access_type(access_type_id=1, name="VALID", inst="GLOBAL"):
    return schemas.ACCESS_TYPES, {
        "access_type_id": access_type_id,
        "access_type": name,
        "inst": inst,
    }


def dump_line(line_no, line, file_name="part-00000", day=DAY):
    return schemas.DUMP_LINES, {
        "file_name": file_name,
        "dump_date": day,
        "line_no": line_no,
        "line": line,
    }


def stored_file(path, size=1, modified_at=datetime(2017, 1, 1)):
    return schemas.STORAGE_FILES, {
        "path": path,
        "size": size,
        "modified_at": modified_at,
    }


def storage_stream(name, folder):
    return schemas.STORAGE_STREAMS, {"stream": name, "folder": folder}


def disk_pool(pool_id, site, capacity):
    return schemas.DISK_POOLS, {"pool_id": pool_id, "site": site, "capacity": capacity}


def write_tables(root, *rows):
    """Append the rows to their tables under ``root``, one new file per table; other missing tables are created empty."""
    for table in schemas.TABLES:
        table_rows = [values for target_table, values in rows if target_table is table]
        assert all(
            set(values) <= {field.name for field in table.fields}
            for values in table_rows
        )
        folder = Path(root) / f"{table.name}.parquet"
        if table_rows or not folder.exists():
            folder.mkdir(parents=True, exist_ok=True)
            columns = [
                pa.array([row.get(name) for row in table_rows], ARROW_TYPES[data_type])
                for _, data_type, name in table.fields
            ]
            part_file = folder / f"part-{len(list(folder.iterdir())):05}.parquet"
            pq.write_table(pa.table(columns, names=table.stored_names), part_file)
    return str(root)
