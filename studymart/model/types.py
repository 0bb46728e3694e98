"""Shorthand for declaring schemas without an active SparkSession."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct_type(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_type_at_path(schema: DataType, path: str) -> DataType | None:
    """Return the type at a dotted path, or None if a field is missing or its parent is not a struct."""
    for field_name in path.split("."):
        if not isinstance(schema, StructType) or field_name not in schema.names:
            return None
        schema = schema[field_name].dataType
    return schema
