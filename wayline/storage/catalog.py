"""Register stored tables in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from wayline.model.spec import DATE, Field, TableSpec

WRITE_ID = "write_id"

# Spark's directory name for a null partition value. Also used as the only partition of an unpartitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_column_ddl(field: Field) -> str:
    default_clause = f" DEFAULT {field.default}" if field.default else ""
    return f"{field.name} {field.type.simpleString()}{default_clause} COMMENT {_text(field.description)}"


def create_or_replace_view(
    spark: SparkSession,
    database: str,
    spec: TableSpec,
    data_path: str,
    writes_by_day: Mapping[str, Sequence[str]],
) -> None:
    """Create or replace the view `<database>.<table name>` over one version of a table.

    The view exposes the declared columns with their comments, then the partition
    column for partition pruning, and carries the table's description and labels. It
    selects the version's partitions from an external table over all write
    directories, so replacing the view switches SQL readers to the new version atomically.
    """
    warehouse_dir = data_path.rsplit("/", 2)[0]
    view = f"`{database}`.{spec.name}"
    external_table = f"`{database}`.{spec.name}_files"
    partition_col = spec.partitioning.name if spec.partitioning else None
    properties = {**spec.labels, "clustered_by": ",".join(spec.cluster_by)}
    properties_ddl = ", ".join(
        f"{_text(key)} = {_text(value)}" for key, value in properties.items()
    )
    metadata_ddl = f"COMMENT {_text(spec.description)} TBLPROPERTIES ({properties_ddl})"

    column_defs = [*map(_build_column_ddl, spec.fields), f"{WRITE_ID} string"]
    view_fields = list(spec.fields)
    if partition_col and partition_col not in spec.columns:
        column_defs.append(f"{partition_col} date")
        view_fields.append(
            Field(
                partition_col,
                DATE,
                f"Day of {spec.partitioning.source}. A filter on it reads only those days.",
            )
        )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_text(warehouse_dir)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({', '.join(column_defs)}) USING parquet "
        f"PARTITIONED BY ({WRITE_ID}{f', {partition_col}' if partition_col else ''}) LOCATION {_text(data_path)} {metadata_ddl}"
    )

    days_by_write: dict[str, list[str]] = {}
    for day, write_ids in writes_by_day.items():
        for write_id in write_ids:
            days_by_write.setdefault(write_id, []).append(day)
    if days_by_write:
        partition_specs = " ".join(
            _partition(write_id, partition_col, day)
            for write_id, days in days_by_write.items()
            for day in days
        )
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_specs}")

    view_columns_ddl = ", ".join(
        f"{field.name} COMMENT {_text(field.description)}" for field in view_fields
    )
    version_filter = (
        " OR ".join(
            _build_partition_predicate(write_id, partition_col, days)
            for write_id, days in days_by_write.items()
        )
        or "false"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} ({view_columns_ddl}) {metadata_ddl} "
        f"AS SELECT {', '.join(field.name for field in view_fields)} FROM {external_table} WHERE {version_filter}"
    )


def _partition(write_id: str, partition_col: str | None, day: str) -> str:
    value = "null" if day == NULL_PARTITION else _text(day)
    return f"PARTITION ({WRITE_ID} = {_text(write_id)}{f', {partition_col} = {value}' if partition_col else ''})"


def _build_partition_predicate(
    write_id: str, partition_col: str | None, days: list[str]
) -> str:
    """Build a SQL predicate that selects the given date partitions from one write."""
    if not partition_col:
        return f"{WRITE_ID} = {_text(write_id)}"
    date_literals = ", ".join(
        f"DATE {_text(day)}" for day in days if day != NULL_PARTITION
    )
    conditions = [f"{partition_col} IN ({date_literals})"] if date_literals else []
    if NULL_PARTITION in days:
        conditions.append(f"{partition_col} IS NULL")
    return f"({WRITE_ID} = {_text(write_id)} AND ({' OR '.join(conditions)}))"
