"""Replace personal data by surrogates that look alike and keep texts consistent.

E-mail addresses, phone numbers, IP addresses, payment card numbers, access keys
and names after a title are detected by pattern. Each gets a replacement of its
own kind: digits stay digits, letters keep their case, punctuation stays in place,
a name keeps its title, its number of words, its gender and its script.

The replacement depends on a secret key and the entity alone, so one person or
address is the same in every document. Replacements are checked against each
other and against all real entities: where two entities would become one, or an
entity would turn into another real one, the later is drawn again. Distinct
entities therefore stay distinct.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import document_key, read_documents, stored, whole_rows, with_results

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "госпожа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "господин")

# Keys of well-known services start with a fixed mark; others mix letters of both cases with digits.
KEY_MARK = (r"(?:(?:AKIA|ASIA|AIza|eyJ)|(?:sk|pk|rk|gh[a-z]|github_pat|glpat|xox[a-z]|hf|npm|key|api|token|secret)"
            r"[_-](?:[a-z]{2,10}[_-])*)")

# By country code, by area code (3-3-4 digits), or by a leading zero.
PHONES = (r"\+\d(?:[ ./()-]{0,2}\d){6,14}(?!\d)",
          r"(?<![\d.+-])(?<!\d )(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
          r"(?<![\d.+-])(?<!\d )0[1-9](?:(?:[ .-]\d{2}){4}|\d{8,9})(?![\d-])",
          r"(?<![\d.+-])(?<!\d )(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])\d{3,8}(?:[ -]\d{2,5}){0,2}(?![\d-])")

PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._+-])[\p{L}\p{N}._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "phone": "|".join(PHONES),
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "key": (r"(?<![0-9A-Za-z])(?=[a-fA-F]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])"
            r"|(?<![\w./+=-])" + KEY_MARK + r"(?=[A-Za-z_-]*\d)[\w-]{16,}+(?:\.[\w-]++){0,2}"
            r"|(?<![\w./+-])(?=[a-z\d+/_-]*[A-Z])(?=[A-Z\d+/_-]*[a-z])(?=[A-Za-z+/_-]*\d)[A-Za-z\d+/_-]{32,}+={0,2}"),
    "name": (r"(?<!\p{L})(?:" + "|".join(FEMALE_TITLES + MALE_TITLES)
             + r")\.? \p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?(?: \p{Lu}\p{Ll}+)?"),
}
ENTITY = "|".join(PATTERNS.values())

# Common given names and family names, by script and gender.
LATIN_FEMALE = ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nina", "Sara", "Sofia", "Eva")
LATIN_MALE = ("Adam", "Daniel", "David", "Felix", "Jonas", "Lucas", "Martin", "Oscar", "Simon", "Thomas")
LATIN_FAMILY = ("Becker", "Costa", "Fischer", "Garcia", "Keller", "Laurent", "Martinez", "Moreau", "Nelson", "Weber")
CYRILLIC_FEMALE = ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья", "Татьяна", "Юлия")
CYRILLIC_MALE = ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман", "Сергей", "Юрий")
CYRILLIC_FAMILY = ("Бондаренко", "Войтенко", "Гончаренко", "Коваленко", "Кравченко", "Лысенко", "Марченко",
                   "Павленко", "Романенко", "Шевченко")


def _pick(names: tuple[str, ...], number: Column) -> Column:
    return F.array(*map(F.lit, names))[(number % len(names)).cast("int")]


def _kind(value: Column) -> Column:
    kind = F.when(value.contains("@"), "email")
    for name in ("ip", "phone", "card", "key"):
        kind = kind.when(value.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.otherwise("name")


def _alike(value: Column, digest: Column) -> Column:
    """Every letter and digit replaced by one of its kind, drawn from a hexadecimal digest."""
    digits = F.translate(digest, "abcdef", "123456")
    letters = F.translate(digest, "0123456789abcdef", "bcdfghklmnprstvw")
    hexadecimal = (F.col("kind") == "key") & value.rlike("^[0-9a-fA-F]+$")

    def draw(c: Column, i: Column) -> Column:
        at = (i % 64 + 1).cast("int")
        lower = F.when(hexadecimal, F.substring(digest, at, F.lit(1))).otherwise(
            F.substring(letters, at, F.lit(1)))
        return (F.when(c.rlike("[0-9]"), F.substring(digits, at, F.lit(1)))
                .when(c.rlike(r"\p{Lu}"), F.upper(lower)).when(c.rlike(r"\p{L}"), lower).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), draw), "")


def surrogate(value: Column, secret: str, attempt: Column) -> Column:
    """The ``attempt``-th replacement of an entity whose type is in the column ``kind``."""
    digest = F.sha2(F.concat_ws("\u0001", F.lit(secret), F.col("kind"), value, attempt.cast("string")), 256)

    def number(at: int) -> Column:
        return F.conv(F.substring(digest, 8 * at + 1, 7), 16, 10).cast("long")

    title = F.regexp_extract(value, r"^(\p{L}+\.? )", 1)
    female = F.regexp_extract(value, r"^(\p{L}+)", 1).isin(*FEMALE_TITLES)
    cyrillic = F.regexp_replace(value, r"^\p{L}+\.? ", "").rlike(r"\p{IsCyrillic}")
    given = F.when(cyrillic, F.when(female, _pick(CYRILLIC_FEMALE, number(0))).otherwise(
        _pick(CYRILLIC_MALE, number(0)))).otherwise(
        F.when(female, _pick(LATIN_FEMALE, number(0))).otherwise(_pick(LATIN_MALE, number(0))))
    family = F.when(cyrillic, _pick(CYRILLIC_FAMILY, number(1))).otherwise(_pick(LATIN_FAMILY, number(1)))
    # each further attempt lengthens the family name by a syllable, so there are always enough names
    syllable = F.when(cyrillic, F.translate(F.substring(digest, 30, 30), "0123456789abcdef", "абвгдежзиклмнопр")).otherwise(
        F.translate(F.substring(digest, 30, 30), "0123456789abcdef", "abdefgiklmnoprst"))
    family = F.concat(family, F.substring(syllable, F.lit(1), 2 * attempt))
    words = F.size(F.split(value, " "))
    name = F.concat(title, F.when(words > 2, F.concat(given, F.lit(" "), family)).otherwise(family))
    address = F.concat_ws(".", *((number(i) % 254 + 1).cast("string") for i in range(4)))
    # the top-level domain of an address, the first digits of a number and the mark of a key say where they belong
    kept_end = F.when(F.col("kind") == "email", F.regexp_extract(value, r"(\.[A-Za-z0-9-]+)$", 1)).otherwise("")
    kept_start = (F.when(F.col("kind") == "phone", F.regexp_extract(value, r"^(\+\d{1,3}(?=[ (-])|\+\d|\(?0)", 1))
                  .when(F.col("kind") == "key", F.regexp_extract(value, f"^({KEY_MARK})", 1)).otherwise(""))
    middle = F.substring(value, F.length(kept_start) + 1, F.length(value) - F.length(kept_start) - F.length(kept_end))
    # short values of one shape soon run out of others, so from the third attempt on they grow, as family names do
    more = F.substring(F.sha2(digest, 256), F.lit(1), F.greatest(2 * attempt - 2, F.lit(0)))
    letters, digits = F.translate(more, "0123456789", "ghklmnprst"), F.translate(more, "abcdef", "123456")
    return (F.when(F.col("kind") == "name", name).when(F.col("kind") == "ip", address)
            .when(F.col("kind") == "email", F.concat(letters, _alike(middle, digest), kept_end))
            .otherwise(F.concat(kept_start, _alike(middle, digest), digits)))


def surrogate_table(entities: DataFrame, secret: str) -> DataFrame:
    """(value, surrogate) for distinct entity values; no two alike, and none a real entity."""
    waiting = stored(entities.select("value").distinct().withColumn("kind", _kind(F.col("value"))), "entities")
    real = waiting.select(F.col("value").alias("surrogate"))
    done, attempt = None, 0
    while True:
        drawn = waiting.withColumn("surrogate", surrogate(F.col("value"), secret, F.lit(attempt)))
        taken = real if done is None else real.union(done.select("surrogate"))
        winners = (drawn.join(taken, "surrogate", "left_anti").groupBy("surrogate").agg(F.min("value").alias("value")))
        winners = stored(winners.select("value", "surrogate"), "surrogates")
        done = winners if done is None else done.union(winners)
        waiting = stored(waiting.join(winners, "value", "left_anti"), "again")
        attempt += 1
        if waiting.isEmpty():
            return done


def with_surrogates(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with all columns, personal data in ``text`` replaced, and n_replaced.

    NULL and empty texts stay as they are. The same entity is replaced alike in
    all rows, and all its occurrences are. Whoever knows ``secret`` can tell which
    surrogate belongs to a known entity, so it must be kept like a password.
    """
    keyed = docs.select(document_key().alias("doc"), F.xxhash64("text").alias("body"),
                        F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))).alias("value"))
    found = stored(keyed.distinct(), "found")
    per_doc = (found.join(surrogate_table(found, secret), "value").groupBy("doc", "body")
               .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("replacements")))
    before, known = F.col("row.text"), F.col("replacements")
    entities = F.regexp_extract_all(before, F.lit(ENTITY), F.lit(0))
    text = F.array_join(F.zip_with(F.split(before, ENTITY, -1), F.transform(entities, lambda x: known[x]),
                                   lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return with_results(whole_rows(docs).join(per_doc, ["doc", "body"], "left"), docs.columns,
                        text=F.when(known.isNull(), before).otherwise(text),
                        n_replaced=F.when(known.isNull(), 0).otherwise(F.size(entities)).cast("long"))


def surrogate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced.

    The report's key is fixed so that runs can be compared; real use passes a secret one.
    """
    return with_surrogates(read_documents(spark, sf_dir), secret="report").select("doc_id", "n_replaced", "text")
