"""Source table definitions and a reader that resolves them by logical name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from tallyveil.errors import SourceError
from tallyveil.session import map_concurrently
from tallyveil.sources.locations import open_location

LOADED_AT = "loaded_at"


@dataclass(frozen=True)
class Source:
    """A Parquet file or folder path (absolute or relative to the source location) and schema."""

    path: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_REGION_SCHEMA = {"r_regionkey": "bigint", "r_name": "string"}
_NATION_SCHEMA = {"n_nationkey": "bigint", "n_name": "string", "n_regionkey": "bigint"}
_CUSTOMER_SCHEMA = {
    "c_custkey": "bigint",
    "c_name": "string",
    "c_nationkey": "bigint",
    "c_acctbal": "decimal(12,2)",
    "c_mktsegment": "string",
}
_ORDERS_SCHEMA = {
    "o_orderkey": "bigint",
    "o_custkey": "bigint",
    "o_orderstatus": "string",
    "o_totalprice": "decimal(12,2)",
    "o_orderdate": "date",
    "o_orderpriority": "string",
}
_LINEITEM_SCHEMA = {
    "l_orderkey": "bigint",
    "l_linenumber": "int",
    "l_quantity": "decimal(12,2)",
    "l_extendedprice": "decimal(12,2)",
    "l_discount": "decimal(12,2)",
    "l_tax": "decimal(12,2)",
    "l_returnflag": "string",
    "l_shipdate": "date",
}
ADDRESS_TEXT_COLUMNS = ("country", "zip", "prefecture", "city", "address", "tel", "fax")
_ADDRESS_SCHEMA = {
    "account_id": "bigint",
    **dict.fromkeys(ADDRESS_TEXT_COLUMNS, "string"),
}
_LOAD_METADATA_SCHEMA = {LOADED_AT: "timestamp_ntz"}
_CDC_METADATA_SCHEMA = {
    "change_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
}

# Tables delivered by the hourly loader.
LOADED_TABLES = {
    "region": Source("src_region.parquet", _REGION_SCHEMA),
    "nation": Source("src_nation.parquet", _NATION_SCHEMA),
    "customer": Source(
        "src_customer.parquet", _CUSTOMER_SCHEMA | _LOAD_METADATA_SCHEMA
    ),
    "orders": Source("src_orders.parquet", _ORDERS_SCHEMA | _LOAD_METADATA_SCHEMA),
    "lineitem": Source(
        "src_lineitem.parquet", _LINEITEM_SCHEMA | _LOAD_METADATA_SCHEMA
    ),
    "address": Source("src_address.parquet", _ADDRESS_SCHEMA | _LOAD_METADATA_SCHEMA),
    "customer_updates": Source(
        "customer_updates.parquet",
        _CDC_METADATA_SCHEMA | _CUSTOMER_SCHEMA | _LOAD_METADATA_SCHEMA,
    ),
    "order_updates": Source(
        "order_updates.parquet",
        _CDC_METADATA_SCHEMA | _ORDERS_SCHEMA | _LOAD_METADATA_SCHEMA,
    ),
    "address_csv_lines": Source(
        "address_csv_lines.parquet",
        {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    ),
    "model_columns": Source(
        "model_columns.parquet",
        {
            "model_name": "string",
            "column_name": "string",
            "data_type": "string",
            "description": "string",
            "tag_settings": "array<struct<meta_key:string,tag_type:string,"
            "tag_name:string,tag_value:string>>",
            "derived_from": "array<struct<model_name:string,column_name:string>>",
        },
    ),
    "role_grants": Source(
        "role_grants.parquet",
        {
            "grant_id": "bigint",
            "role_name": "string",
            "grantee_type": "string",
            "grantee_name": "string",
            "granted_at": "timestamp_ntz",
            "revoked_at": "timestamp_ntz",
        },
    ),
    "address_reads": Source(
        "address_reads.parquet",
        {
            "read_id": "bigint",
            "user_name": "string",
            "role_name": "string",
            "account_id": "bigint",
            "read_at": "timestamp_ntz",
        },
    ),
    "erasure_requests": Source(
        "erasure_requests.parquet",
        {
            "request_id": "bigint",
            "account_id": "bigint",
            "requested_at": "timestamp_ntz",
        },
    ),
}

# A plain TPC-H export shared by other teams. It has no load timestamps, and column types may vary.
SHARED_TABLES = {
    "region": Source("region.parquet", _REGION_SCHEMA),
    "nation": Source("nation.parquet", _NATION_SCHEMA),
    "customer": Source("customer.parquet", _CUSTOMER_SCHEMA),
    "orders": Source("orders.parquet", _ORDERS_SCHEMA),
    "lineitem": Source("lineitem.parquet", _LINEITEM_SCHEMA),
}

SALES_SOURCE_KEYS = {
    "customer": "c_custkey",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
    "nation": "n_nationkey",
    "region": "r_regionkey",
}


class Sources:
    """Reader for the declared ``tables`` at one ``location``.

    The location is a folder of Parquet tables, or ``catalog:<database>`` for catalog tables of any
    format named after the files. A source's file listing is cached on first use, so all reads
    through one instance see the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Mapping[str, Source] = LOADED_TABLES,
    ):
        self.spark = spark
        self.location = str(location)
        self.tables = tables
        self._place = open_location(spark, self.location)
        self._scans: dict[str, DataFrame] = {}

    def relocated(self, **paths: str) -> Sources:
        """Return a copy with the given source paths overridden and no cached file listings."""
        overrides = {
            name: replace(self._declared(name), path=path)
            for name, path in paths.items()
        }
        return Sources(self.spark, self.location, {**self.tables, **overrides})

    def path(self, name: str) -> str:
        """Return a source's full path or catalog name."""
        return self._place.resolve(self._declared(name).path)

    def require(self, *names: str) -> Sources:
        """List and validate the named sources concurrently, to fail fast before any processing."""
        map_concurrently(self.spark, self.scan, names)
        return self

    def scan(self, name: str) -> DataFrame:
        """Return a source exactly as stored, including undeclared columns."""
        if name not in self._scans:
            try:
                df = self._place.read(self.path(name))
            except AnalysisException as error:
                raise SourceError(
                    f"source {name} is missing at {self.path(name)}"
                ) from error
            self._scans[name] = _require_columns(
                df, name, *self._declared(name).columns
            )
        return self._scans[name]

    def read(self, name: str, *extra_columns: str) -> DataFrame:
        """Read a source's declared columns plus any ``extra_columns``."""
        df = _require_columns(self.scan(name), name, *extra_columns)
        return df.selectExpr(*self._select_list(name), *extra_columns)

    def query(self, name: str) -> str:
        """Return the SQL equivalent of ``read``, for views that reflect source changes."""
        columns = ", ".join(self._select_list(name))
        return f"SELECT {columns} FROM {self._place.in_sql(self.path(name))}"

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes when the source's files change."""
        return self._place.fingerprint(self.path(name))

    def _declared(self, name: str) -> Source:
        if name not in self.tables:
            raise SourceError(
                f"unknown source {name!r}; declared are {sorted(self.tables)}"
            )
        return self.tables[name]

    def _select_list(self, name: str) -> list[str]:
        """Select timestamps as UTC ``timestamp_ntz`` so dates ignore the session time zone."""
        schema = self.scan(name).schema
        return [
            (
                f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970') AS {column}"
                if isinstance(schema[column].dataType, TimestampType)
                else column
            )
            for column in self._declared(name).columns
        ]


def _require_columns(df: DataFrame, name: str, *required_columns: str) -> DataFrame:
    missing_columns = [
        column for column in required_columns if column not in df.columns
    ]
    if missing_columns:
        raise SourceError(f"source {name} lacks the columns {missing_columns}")
    return df
