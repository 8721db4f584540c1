"""Readers and writers for UTF-8 JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadstone.functions.json_values import fit
from loadstone.functions.names import columns_by_name, named
from loadstone.operators.nested import parse_json
from loadstone.sources.objects import encode_folder_name, write_objects
from loadstone.sources.parquet_files import check_not_overwriting_input

_CORRUPT_RECORD_COLUMN = "_misfit_document"
_JSON_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON document per row, including null fields."""
    check_not_overwriting_input(rows, path)
    rows.write.json(path, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all ``.json`` files under a directory in a single scan.

    Pass an explicit ``schema`` in jobs: inference reads the data twice and infers string elements for
    arrays of nulls. With a schema, a type mismatch nulls only that value, whereas Spark's reader would
    discard the entire enclosing array. A line of malformed JSON fails the read.
    """
    reader = spark.read.options(**_JSON_READ_OPTIONS)
    if schema is None:
        return reader.json(path)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    read_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    documents = parse_json(
        reader.json(
            path, read_schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
        ),
        _CORRUPT_RECORD_COLUMN,
        "_reread",
    )
    document = (
        F.when(
            F.col(_CORRUPT_RECORD_COLUMN).isNull(),
            F.struct(*columns_by_name(schema.names)),
        )
        .when(F.col("_reread").isNotNull(), fit(F.col("_reread"), schema))
        .otherwise(
            F.raise_error(
                F.concat(F.lit("MALFORMED JSON document: "), _CORRUPT_RECORD_COLUMN)
            )
        )
    )
    return documents.select(F.inline(F.array(document)))


def write_json_by_key(
    rows: DataFrame,
    path: str,
    key_column: str,
    json_column: str | None = None,
    file_name: str = "document.json",
) -> None:
    """Upsert one document per key at ``KEY/file_name``, leaving keys absent from ``rows`` untouched.

    ``json_column`` names a column of serialized JSON; by default the whole row is serialized.
    Duplicate keys raise an error before anything is written.
    """
    if (
        duplicate := rows.groupBy(named(key_column).alias("key"))
        .count()
        .where(F.col("count") > 1)
        .first()
    ):
        raise ValueError(f"the key {duplicate.key!r} has several documents")
    row_json = F.to_json(
        F.struct(*columns_by_name(rows.columns)), {"ignoreNullFields": "false"}
    )
    object_path = F.concat(
        encode_folder_name(named(key_column)), F.lit(f"/{file_name}")
    )
    write_objects(
        rows.select(object_path, named(json_column) if json_column else row_json).toDF(
            "object_path", "content"
        ),
        path,
    )


def read_json_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``.json`` files under a directory as raw strings in a ``json`` column."""
    return spark.read.options(**_JSON_READ_OPTIONS).text(path).toDF("json")
