"""Rendering changes as SQL statements against the replica tables.

``insert into T(c1,...) values(v1,...);`` quotes every non-null value;
``update T set c1=v1,... where id=K;`` leaves numeric columns unquoted;
``delete from T where id=K;``. ``T`` is ``database.table`` so that same-named
tables of different databases stay apart. Quotes and backslashes in values are
doubled, empty strings are written as null, temporal values are written as
the type normalization formats them. Statements are built from the image maps
with ``transform`` over their entries, so column order follows the image.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.cdc.normalize import DEFAULT_FORMATS, TemporalFormats, text_value
from tidewater.operators.cdc.tables import CAPTURED, NUMERIC, STRING, TEMPORAL, CaptureTable


def quote_literal(value: Column) -> Column:
    """``'value'`` with quotes and backslashes doubled."""
    escaped = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def _class_map(tables: Sequence[CaptureTable]) -> Column:
    """Map from ``database.table.column`` to the SQL class of every non-string column."""
    pairs = []
    for t in tables:
        for c in t.columns:
            if c.sql_class != STRING:
                pairs += [F.lit(f"{t.qualified}.{c.name}"), F.lit(c.sql_class)]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")


def _value_text(value: Column, cls: Column, fmt: TemporalFormats) -> Column:
    out = value
    for sql_class in TEMPORAL:
        out = F.when(cls == sql_class, text_value(value, sql_class, fmt)).otherwise(out)
    return out


def _is_blank(v: Column) -> Column:
    return v.isNull() | (v == "")


def statements(
    changes: DataFrame, tables: Sequence[CaptureTable] = CAPTURED, fmt: TemporalFormats = DEFAULT_FORMATS
) -> DataFrame:
    """Add ``statement`` to each valid change (needs ``database, table_name, op, before, after``)."""
    qualified = F.concat_ws(".", "database", "table_name")
    classes = _class_map(tables)
    # Generic path: each image field once as (key, text, class).
    fields = F.transform(
        F.map_entries(F.col("after")),
        lambda e: F.struct(
            e["key"].alias("key"),
            e["value"].alias("value"),
            F.coalesce(F.try_element_at(classes, F.concat(qualified, F.lit("."), e["key"])), F.lit(STRING)).alias("cls"),
        ),
    )
    texts = F.transform(
        fields, lambda f: F.struct(f["key"].alias("key"), _value_text(f["value"], f["cls"], fmt).alias("v"), f["cls"].alias("cls"))
    )

    def insert_value(f: Column) -> Column:
        return F.when(_is_blank(f["v"]), F.lit("null")).otherwise(quote_literal(f["v"]))

    def update_pair(f: Column) -> Column:
        rendered = F.when(_is_blank(f["v"]), F.lit("null")).when(f["cls"] == NUMERIC, f["v"]).otherwise(quote_literal(f["v"]))
        return F.concat(f["key"], F.lit("="), rendered)

    key_col = F.lit("id")
    key_numeric = F.lit(True)
    for t in tables:
        spec = t.column(t.key)
        key_col = F.when(qualified == t.qualified, F.lit(t.key)).otherwise(key_col)
        key_numeric = F.when(qualified == t.qualified, F.lit(spec is not None and spec.sql_class == NUMERIC)).otherwise(
            key_numeric
        )
    key_text = F.try_element_at(F.col("before"), key_col)
    key_rendered = F.when(key_numeric, key_text).otherwise(quote_literal(key_text))
    where = F.concat(F.lit(" where "), key_col, F.lit("="), key_rendered, F.lit(";"))

    insert = F.concat(
        F.lit("insert into "),
        qualified,
        F.lit("("),
        F.array_join(F.map_keys(F.col("after")), ","),
        F.lit(") values("),
        F.array_join(F.transform(texts, insert_value), ","),
        F.lit(");"),
    )
    update = F.concat(F.lit("update "), qualified, F.lit(" set "), F.array_join(F.transform(texts, update_pair), ","), where)
    delete = F.concat(F.lit("delete from "), qualified, where)
    op = F.col("op")
    statement = F.when(op == "d", delete)
    # Fast path: an image whose fields are exactly the table's columns, in
    # order, is rendered with plain column expressions (whole-stage codegen)
    # instead of a lambda over its entries.
    for t in tables:
        names = [c.name for c in t.columns]
        usual = (qualified == t.qualified) & (F.map_keys(F.col("after")) == F.array(*[F.lit(n) for n in names]))
        fast_insert, fast_update = _table_statements(t, where, fmt)
        statement = statement.when(op.isin("r", "c") & usual, fast_insert).when((op == "u") & usual, fast_update)
    statement = statement.when(op.isin("r", "c"), insert).when(op == "u", update)
    return changes.withColumn("statement", statement)


def _table_statements(table: CaptureTable, where: Column, fmt: TemporalFormats) -> tuple[Column, Column]:
    """Insert and update statements of ``table`` built column by column."""
    values, pairs = [], []
    for c in table.columns:
        v = F.col("after").getItem(c.name)
        if c.sql_class in TEMPORAL:
            # Formatted text is never empty; naming it once formats it once.
            value = F.coalesce(quote_literal(text_value(v, c.sql_class, fmt)), F.lit("null"))
            values.append(value)
            pairs.append(F.concat(F.lit(f"{c.name}="), value))
            continue
        values.append(F.when(_is_blank(v), F.lit("null")).otherwise(quote_literal(v)))
        rendered = v if c.sql_class == NUMERIC else quote_literal(v)
        pairs.append(F.concat(F.lit(f"{c.name}="), F.when(_is_blank(v), F.lit("null")).otherwise(rendered)))
    names = ",".join(c.name for c in table.columns)
    insert = F.concat(
        F.lit(f"insert into {table.qualified}({names}) values("), F.concat_ws(",", *values), F.lit(");")
    )
    update = F.concat(F.lit(f"update {table.qualified} set "), F.concat_ws(",", *pairs), where)
    return insert, update


def merge_statements(
    split: DataFrame, tables: Sequence[CaptureTable] = CAPTURED, fmt: TemporalFormats = DEFAULT_FORMATS
) -> DataFrame:
    """One repeatable MySQL statement per changed key: ``database, table_name, id, last_seq, statement``.

    ``split`` holds key-split changes (``changelog.split_keys``). The last change of
    a key decides: an upsert of its whole image or a delete. The statements can run
    in any order and more than once.
    """
    keys = ["database", "table_name", "id"]
    last = F.max_by(F.struct("seq", "op", "image"), F.struct("seq", "sub"))
    latest = split.groupBy(*keys).agg(last.alias("_l"))
    rendered = statements(
        latest.select(
            *keys,
            F.col("_l.seq").alias("last_seq"),
            F.when(F.col("_l.op") == "d", "d").otherwise("c").alias("op"),
            F.create_map(F.lit("id"), F.col("id").cast("string")).alias("before"),
            F.col("_l.image").alias("after"),
        ),
        tables,
        fmt,
    )
    sets = F.array_join(F.transform(F.map_keys("after"), lambda c: F.concat(c, F.lit("=values("), c, F.lit(")"))), ",")
    upsert = F.concat(F.rtrim("statement", F.lit(";")), F.lit(" on duplicate key update "), sets, F.lit(";"))
    return rendered.select(*keys, "last_seq", F.when(F.col("op") == "d", F.col("statement")).otherwise(upsert).alias("statement"))
