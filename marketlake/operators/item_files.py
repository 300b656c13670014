"""Item lines as partners deliver them: delimited text, split and checked in Spark expressions.

A quote protects commas up to the next one, and a doubled quote inside stands for one. A bare
empty field is missing; any other value has to fit its column as it stands, blanks included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.tables import ORDER_ITEMS

FIELD = r',((?:[^",]|"[^"]*+")*+)'
QUOTED = r'\A"((?:[^"]|"")*+)"\z'
FORMS = {
    "string": r"(?i)\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z",
    "int": r"\A[+-]?[0-9]++\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "float": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z",
}


def _typed(value: Column, kind: T.DataType) -> Column:
    """The value in its column's type; null where it does not fit. Ids become lower case."""
    name = kind.simpleString()
    fits = F.regexp_like(value, F.lit(FORMS[name]))
    return F.when(fits, F.lower(value) if name == "string" else value.try_cast(kind))


def without_headers(lines: DataFrame) -> DataFrame:
    """All lines but the first of each file, which names the columns."""
    first = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    return lines.join(first, ["file_name", "line_id"], "left_anti")


def split_lines(lines: DataFrame) -> DataFrame:
    """``line_id``, ``file_name``, ``line`` and ``values``, its unquoted fields; null if there aren't as many as
    columns or a quote stays open."""
    open_quote = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2 == 1
    # A column of its own, so that a line is split once for both the number of fields and their values.
    lines = lines.withColumn("raw", F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD), F.lit(1)))
    fields = F.transform("raw", lambda f: F.when(F.regexp_like(f, F.lit(QUOTED)), F.replace(F.regexp_extract(f, QUOTED, 1), F.lit('""'), F.lit('"')))
                         .when(f != "", f))
    whole = ~open_quote & (F.size("raw") == len(ORDER_ITEMS.columns))
    return lines.select("line_id", "file_name", "line", F.when(whole, fields).alias("values"))


def read_item_lines(lines: DataFrame) -> DataFrame:
    """Every line but the headers with its typed columns, and ``fault``, which is null for a good line.

    A faulty line names ``field_count`` or the first column whose value does not fit, and has
    none of the seven columns. No line stops the load.
    """
    split = split_lines(without_headers(lines))
    typed = {f.name: _typed(F.get("values", F.lit(i)), f.dataType) for i, f in enumerate(ORDER_ITEMS.schema.fields)}
    checked = split.select("*", *[value.alias(name) for name, value in typed.items()])
    wrong = [F.when(F.get("values", F.lit(i)).isNotNull() & F.col(name).isNull(), name) for i, name in enumerate(typed)]
    fault = F.when(F.col("values").isNull(), "field_count").otherwise(F.coalesce(*wrong))
    return (checked.withColumn("fault", fault)
            .select("line_id", "file_name", "line", "fault", *[F.when(F.col("fault").isNull(), F.col(name)).alias(name) for name in typed]))


def refused_values(lines: DataFrame) -> DataFrame:
    """Per column of the files: values found, those that a typed load would refuse, and one example."""
    split = split_lines(without_headers(lines)).where("values is not null")
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit("uuid" if f.dataType == T.StringType() else f.dataType.simpleString()).alias("expected_type"),
                               F.get("values", F.lit(i)).alias("value"), _typed(F.get("values", F.lit(i)), f.dataType).isNull().alias("refused"))
                      for i, f in enumerate(ORDER_ITEMS.schema.fields)])
    return (split.select(F.inline(cells)).where("value is not null").groupBy("column_name", "expected_type")
            .agg(F.count("*").alias("checked"), F.count_if("refused").alias("failures"), F.min(F.when(F.col("refused"), F.col("value"))).alias("example")))
