"""Personal data replaced by surrogates of the same type and form.

Addresses, phone and card numbers, network addresses, access tokens and titled names are found by
pattern. All capitalised words after a title are names, and are replaced wherever they recur in the
document. Each distinct entity gets one keyed replacement for the whole corpus, so equal mentions
stay equal (coreference). A replacement keeps the form: digits become digits, letters letters of the
same case, network addresses stay valid, and a name is drawn from a list for the gender of its title
and written in the case of the original. Replacements are checked against each other and against
all real entities; those that collide are drawn again until every entity has its own.

Only DataFrame functions are used. Texts without an entity never leave their scan; entities are
aggregated before they are joined, so one frequent entity is one row.

Defined results for odd input: null and empty texts come back as they are, with 0 entities;
repeated rows come back alike; an empty table gives an empty result; further columns pass through
unless they are called ``n_entities`` or like a working column (``WORKING``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.session import new_work_dir

# Patterns start only where a token starts and use possessive repeats, so that a long run of
# letters or digits is scanned once.
EMAIL = (r"(?<![\p{L}\p{M}\w.%+-])[\p{L}\p{M}\w.%+-]{1,64}+@[\p{L}\p{M}0-9-]{1,63}+"
         r"(?:\.[\p{L}\p{M}0-9-]{1,63}+){1,8}+")
IPV4 = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
# At least seven digits in all; the first group may be a single digit, and four pairs may follow it.
PHONE = (r"(?<![\d+])\+(?=(?:[ .()-]{0,3}\d){7})\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\(?\d{1,4}\)?"
         r"(?:(?:[ .-]?\d\d){4}|(?:[ .-]?\d{2,4}){2,3})(?!\d)")
LOCAL_PHONE = r"(?<![\d+])\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}(?!\d)"
CARD = r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)"
TOKEN = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
MALE = r"(?<=\b(?:Mr|Mr\.|Herr|Monsieur|Señor|Sr\.) )\p{Lu}[\p{L}'-]{1,40}+"
FEMALE = r"(?<=\b(?:Mrs|Mrs\.|Ms|Ms\.|Miss|Frau|Madame|Señora|Sra\.) )\p{Lu}[\p{L}'-]{1,40}+"
MORE_NAMES = r"(?: \p{Lu}[\p{L}'-]{1,40}+)*+"
# The first character decides which patterns are tried at all; most places in a text try none.
ENTITY = (rf"(?=[0-9+(])(?:{IPV4}|{PHONE}|{LOCAL_PHONE}|{CARD})|(?=[0-9a-fA-F]{{32}}){TOKEN}"
          rf"|(?=\p{{Lu}})(?:{MALE}|{FEMALE})|{EMAIL}")

WORKING = ("_found", "_male", "_names", "_pattern", "_row", "_map")

# Names that stand in for detected ones, by the gender of the title and the script.
LATIN_MALE = "Adrian Bruno Carlos David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Noel Oscar".split()
LATIN_FEMALE = "Alice Bianca Clara Diana Elena Flora Greta Hanna Irene Julia Karin Laura Marta Nora Olga".split()
CYRILLIC_MALE = "Андрей Борис Виктор Денис Иван Максим Олег Павел".split()
CYRILLIC_FEMALE = "Анна Вера Дарья Елена Ирина Мария Ольга Софья".split()


def _stream(value: Column, key: str, attempt: int) -> Column:
    """64 hexadecimal digits that only holders of ``key`` can derive from ``value``."""
    inner = F.sha2(F.concat(F.lit(f"{key}|{attempt}|"), value), 256)
    return F.sha2(F.concat(F.lit(f"{key}|"), inner), 256)


def _same_form(value: Column, stream: Column) -> Column:
    """``value`` with keyed digits for digits and keyed letters for letters of the same case."""
    chars = F.split(value, "")

    def swap(c: Column, i: Column) -> Column:
        # Two hexadecimal digits of the stream for each character; longer values go round.
        n = F.conv(F.substr(stream, F.pmod(i * 2, F.lit(62)) + 1, F.lit(2)), 16, 10).cast("int") + i
        return (F.when(c.rlike("[0-9]"), F.pmod(n, F.lit(10)).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.char(F.pmod(n, F.lit(26)) + 65))
                .when(c.rlike(r"[\p{L}\p{M}]"), F.char(F.pmod(n, F.lit(26)) + 97)).otherwise(c))

    return F.array_join(F.transform(chars, swap), "")


def _hex_form(value: Column, stream: Column) -> Column:
    """A keyed token as long as ``value`` and in its case."""
    token = F.substr(F.concat(stream, F.sha2(stream, 256)), F.lit(1), F.length(value))
    return F.when(value == F.upper(value), F.upper(token)).otherwise(token)


def _octets(stream: Column) -> Column:
    part = [F.conv(F.substring(stream, 1 + 2 * k, 2), 16, 10).cast("int") for k in range(4)]
    return F.concat_ws(".", F.pmod(part[0], F.lit(222)) + 1, part[1], part[2],
                       F.pmod(part[3], F.lit(254)) + 1)


def _name(value: Column, stream: Column, attempt: int, latin: list[str], other: list[str]) -> Column:
    """A name of the value's script; later attempts join two, so that names never run out."""
    def draw(names: list[str], at: int) -> Column:
        n = F.conv(F.substring(stream, at, 4), 16, 10).cast("int")
        return F.get(F.array(*map(F.lit, names)), F.pmod(n, F.lit(len(names))))

    def full(names: list[str]) -> Column:
        return F.concat_ws("-", *[draw(names, 1 + 4 * k) for k in range(min(attempt, 14) + 1)])

    name = F.when(value.rlike(r"\p{IsCyrillic}"), full(other)).otherwise(full(latin))
    return F.when((value == F.upper(value)) & (F.length(value) > 1), F.upper(name)).otherwise(name)


def entity_kind(value: Column, male: Column) -> Column:
    return (F.when(value.contains("@"), "email").when(value.rlike(f"^(?:{TOKEN})$"), "token")
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ipv4").when(value.rlike(r"\d"), "number")
            .when(male, "male name").otherwise("female name"))


def surrogate(value: Column, kind: Column, key: str, attempt: int) -> Column:
    """A keyed replacement for ``value``. Short forms run out of free values, so later attempts draw longer
    ones."""
    stream = _stream(value, key, attempt)

    def more(sign: str) -> Column:
        return _same_form(F.lit(sign * (attempt // 3)), F.sha2(stream, 256)) if attempt >= 3 else F.lit("")

    email = F.concat(_same_form(F.substring_index(value, "@", 1), stream), more("x"), F.lit("@"),
                     _same_form(F.regexp_extract(value, r"@(.*)\.[^.]*$", 1), F.sha2(stream, 256)),
                     F.lit("."), F.substring_index(value, ".", -1))
    return (F.when(kind == "email", email).when(kind == "token", _hex_form(value, stream))
            .when(kind == "ipv4", _octets(stream))
            .when(kind == "number", F.concat(_same_form(value, stream), more("1")))
            .when(kind == "male name", _name(value, stream, attempt, LATIN_MALE, CYRILLIC_MALE))
            .otherwise(_name(value, stream, attempt, LATIN_FEMALE, CYRILLIC_FEMALE)))


def surrogate_table(spark: SparkSession, entities: DataFrame, key: str, work: str) -> DataFrame:
    """(value, kind, surrogate) with one surrogate for each of the distinct ``entities`` (value,
    kind), none of them shared and none equal to a real value. Each round settles the entities whose
    draw is free and unique or first among equals, and draws again for the rest."""
    entities.write.parquet(f"{work}/entities")
    real = spark.read.parquet(f"{work}/entities")
    pending, settled, attempt = real, None, 0
    while True:
        drawn = pending.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), key, attempt))
        taken = real.select(F.col("value").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("surrogate"))
        free = drawn.join(taken, "surrogate", "left_anti")
        first = free.groupBy("surrogate").agg(F.min_by(F.struct("value", "kind"), "value").alias("e"))
        first.select("e.value", "e.kind", "surrogate").write.parquet(f"{work}/settled/round={attempt}")
        settled = spark.read.parquet(f"{work}/settled").drop("round")
        pending = real.join(settled, ["value"], "left_anti")
        attempt += 1
        if pending.isEmpty():
            return settled


def name_parts(text: Column, pattern: str) -> Column:
    """The distinct words of all names whose first word fits ``pattern``, without a genitive's ending."""
    names = F.regexp_extract_all(text, F.lit(f"{pattern}{MORE_NAMES}"), F.lit(0))
    return F.array_distinct(F.transform(F.flatten(F.transform(names, lambda n: F.split(n, " "))),
                                        lambda n: F.regexp_replace(n, "(?:'s|['-]+)$", "")))


def entities_with(names: Column) -> Column:
    """The pattern of all entities of a document that has ``names``, which hold letters, ' and - only."""
    # In descending order, a name comes before those that it begins with.
    listed = F.array_join(F.sort_array(names, False), "|")
    return F.when(F.size(names) == 0, F.lit(ENTITY)).otherwise(F.concat(
        F.lit(r"(?<![\p{L}\p{M}\w])(?:"), listed,
        F.lit(rf")(?![\p{{L}}\p{{M}}\w]|[\p{{L}}\p{{M}}\w.%+-]{{0,64}}+@)|{ENTITY}")))


def replace_entities(docs: DataFrame, key: str, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_entities``."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "surrogates")
    docs = docs.drop("n_entities", *WORKING)
    holds = F.coalesce(F.col(text).rlike(ENTITY), F.lit(False))
    plain = docs.where(~holds).withColumn("n_entities", F.lit(0))
    marked = docs.where(holds).withColumn("_male", name_parts(F.col(text), MALE)).withColumn(
        "_names", F.array_union("_male", name_parts(F.col(text), FEMALE))).withColumn(
        "_pattern", entities_with(F.col("_names"))).withColumn(
        "_found", F.regexp_extract_all(F.col(text), F.col("_pattern"), F.lit(0))).withColumn(
        "_row", F.xxhash64(F.col(id_col), F.col(text)))
    marked.write.parquet(f"{work}/marked")
    marked = spark.read.parquet(f"{work}/marked")
    mentions = marked.select("_row", "_male", F.explode(F.array_distinct("_found")).alias("value")).select(
        "_row", "value", entity_kind(F.col("value"), F.array_contains("_male", F.col("value"))).alias("kind"))
    table = surrogate_table(spark, mentions.groupBy("value").agg(F.max("kind").alias("kind")), key, work)
    swaps = (mentions.join(table.select("value", "surrogate"), "value").groupBy("_row")
             .agg(F.map_from_entries(F.array_distinct(F.collect_list(F.struct("value", "surrogate"))))
                  .alias("_map")))
    # Pieces between entities and the entities' surrogates, taken in turn.
    rebuilt = F.expr(f"""array_join(zip_with(split(`{text}`, _pattern, -1), _found,
        (piece, value) -> concat(piece, coalesce(_map[value], ''))), '')""")
    replaced = (marked.join(swaps, "_row").withColumn("n_entities", F.size("_found"))
                .withColumn(text, rebuilt).drop(*WORKING))
    return plain.unionByName(replaced)
