"""Sales for others: CSV files that another warehouse can load, and rows without personal data."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import money
from starmart.operators.keys import dense_index, lookup
from starmart.schema import STAGED_COLUMNS, STAGED_FIELDS
from starmart.session import materialize
from starmart.sinks.files import write_files
from starmart.sources.folders import read_landing_folder

RECORDS_PER_FILE = 1000


# ---------------------------------------------------------------- CSV files

def _csv_field(name: str, kind: str) -> Column:
    """A value as CSV text: null is nothing at all, texts always stand in quotes."""
    value = F.col(name)
    if kind == "string":
        text = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    elif kind.startswith("decimal"):
        # Never in the form 1E-7, which a cast to text may give.
        text = F.trim(F.to_char(value, F.lit("MI99999999999999999990.999999999999999999")))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def staged_csv_files(staged: DataFrame, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """The staged sales as CSV texts of `records_per_file` records each, by ascending id.

    Every text has the header and layout of landing files. Each record becomes one text
    before the sales are numbered, so the wide columns are shuffled only once.
    """
    fields = [_csv_field(name, kind.simpleString()) for name, kind in STAGED_FIELDS]
    lines = dense_index(staged.select("id", F.concat_ws(",", *fields).alias("fields")), ["id"], "place", start=0)
    number = (F.col("place") % records_per_file + 1).cast("int")
    record = F.struct(number.alias("number"), F.concat_ws(",", number.cast("string"), "fields").alias("text"))
    files = lines.groupBy(F.expr(f"place div {records_per_file}").alias("file")).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_list(record)).alias("found"),  # never more than records_per_file
    )
    header = F.lit(",".join(["id_csv", *STAGED_COLUMNS]))
    return files.select(
        F.format_string("sales-%012d.csv", F.col("file") + 1).alias("file_name"), "first_id", "last_id", "records",
        F.concat(F.array_join(F.concat(F.array(header), F.col("found.text")), "\n"), F.lit("\n")).alias("body"),
    )


def export_staged_csv(staged: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Write the staged sales as CSV files into a new `folder`; one row for each file.

    The files are read back, and the job fails if any is missing or differs.
    """
    files = materialize(staged_csv_files(staged, records_per_file))
    if write_files(files, "file_name", "body", folder):
        written = read_landing_folder(files.sparkSession, folder).select("file_name", F.sha2("body", 256).alias("found"))
        sent = files.select("file_name", F.sha2("body", 256).alias("sent"))
        wrong = sent.join(written, "file_name", "full").where(~F.col("sent").eqNullSafe(F.col("found"))).count()
        if wrong:
            raise ValueError(f"{wrong} files in {folder} differ from the staged sales")
    return files


# ---------------------------------------------------------------- rows without personal data

TRAITS = ["pet_type", "age_band", "country"]
LEAST_PERSONS = 10


def keyed_hash(secret: str, value: Column) -> Column:
    """HMAC-SHA256 of a text as hexadecimal digits."""
    key = secret.encode().ljust(64, b"\0")
    if len(key) > 64:
        raise ValueError("the secret has more than 64 bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def _same(left: list[str], right: list[str]) -> Column:
    return reduce(and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)))


def hide_rare_traits(persons: DataFrame, least: int = LEAST_PERSONS) -> DataFrame:
    """Persons with their traits, as far as at least `least` persons share them.

    Pet, age band and country are hidden in turn for all whose combination is too rare at
    that point. Who still stands out then is left out. The rounds work on one row for each
    combination with its number of persons.
    """
    shown, summed = [f"shown_{t}" for t in TRAITS], [f"summed_{t}" for t in TRAITS]
    table = persons.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("persons"))
    table = table.select("*", *[F.col(t).alias(s) for t, s in zip(TRAITS, shown)])

    def with_sharing(table: DataFrame) -> DataFrame:
        table = materialize(table)
        sums = table.groupBy(*[F.col(a).alias(b) for a, b in zip(shown, summed)]).agg(F.sum("persons").alias("sharing"))
        return table.join(sums, _same(shown, summed)).drop(*summed)

    for column in shown:
        table = with_sharing(table).withColumn(column, F.when(F.col("sharing") >= least, F.col(column))).drop("sharing")
    safe = with_sharing(table).where(F.col("sharing") >= least)
    renamed = safe.select(*[F.col(t).alias(s) for t, s in zip(TRAITS, summed)], *shown)
    return persons.join(renamed, _same(TRAITS, summed)).drop(*TRAITS, *summed).withColumnsRenamed(dict(zip(shown, TRAITS)))


def anonymous_sales(
    staged: DataFrame, people: DataFrame, master: DataFrame, secret: str, least: int = LEAST_PERSONS
) -> DataFrame:
    """The sales of all persons who do not stand out, with a key for each person.

    `people` gives each customer id its person, `master` each person's traits. The keys
    cannot be worked out, or tied to those of another export, without the secret. Rows are
    sorted by what they show, so their order tells nothing about the staged table.
    """
    persons = master.select(
        "person_id", "pet_type", (F.floor(F.col("age") / 10) * 10).cast("bigint").alias("age_band"), "country"
    )
    safe = materialize(hide_rare_traits(persons, least))
    rare = safe.groupBy(*TRAITS).count().where(F.col("count") < least).count()
    if rare:
        raise ValueError(f"{rare} combinations of traits are shared by fewer than {least} persons")
    buyers = people.select("customer_id", F.col("group_id").alias("person_id")).join(safe, "person_id").select(
        "customer_id", keyed_hash(secret, F.col("person_id").cast("string")).alias("person_key"), *TRAITS
    )
    sales = staged.where(F.col("sale_customer_id").isNotNull()).select(
        F.col("sale_customer_id").alias("customer_id"), F.trunc("sale_date", "month").alias("month"),
        F.col("sale_product_id").alias("product_id"), F.col("sale_quantity").alias("quantity"),
        money("sale_total_price", "sale total").alias("total_price"),
    )
    columns = ["person_key", *TRAITS, "month", "product_id", "quantity", "total_price"]
    return lookup(sales, materialize(buyers), "customer_id", "inner").select(*columns).orderBy(*columns)
