"""Personal data replaced by surrogates of the same kind and form.

Found are e-mail and IP addresses, phone, card, account and social security
numbers, access keys and other long hexadecimal secrets, given names from the
lists below, family names that follow a given name or a form of address, and
any name that its bearer is introduced by ("my name is ...").  Other names that
are not in the lists are not found.

A surrogate depends on a secret key and the entity, not on where it stands.
The same person, number or address therefore gets the same surrogate in every
document, also where spacing or punctuation differ.  Numbers keep their
grouping, e-mail addresses their ending, given names their gender and script,
family names their script.  Surrogates are checked across all documents: if
two entities share one, or one equals a real entity, another is drawn, so
distinct entities stay distinct.  Given names are shifted within their list,
which can't collide.

All steps are DataFrame operations.  NULL and empty texts stay as they are.
Every row is treated by its own text, also if ids repeat or are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import write_through

#: Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): "Anna Maria Laura Julia Sofia Emma Elena Carmen Lucía Sarah Claire Camille Élodie Ingrid Katharina "
                         "Elizabeth Jennifer Jessica Emily Patricia".split(),
    ("latin", "male"): "Peter Thomas Michael Andreas Stefan Jürgen Carlos Miguel José Javier Pierre François Antoine David "
                       "James William Robert Daniel Matthew Christopher".split(),
    ("cyrillic", "female"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    ("cyrillic", "male"): "Иван Сергей Алексей Дмитрий Андрей Николай Михаил Владимир".split(),
}
#: Forms of address that a family name follows.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora Господин Госпожа".split()
#: Words that introduce a person by one or two names.
INTRODUCTIONS = ("[Mm]y name is", "[Ff]ull name:", "[Ff]irst name:", "[Ll]ast name:", "[Ss]igned by", "[Ii]ch heiße",
                 "[Mm]ein Name ist", "[Jj]e m['’]appelle", "[Mm]e llamo", "[Mm]i nombre es", "[Мм]еня зовут")
#: Family names are put together from these, by script.
NAME_PARTS = {
    "latin": "bal ber cor dan del fal gar hal kel lan mar mol nor pel ros sal tor val wen wil".split(),
    "cyrillic": "бал вер гор дан зор кал лав мар нор пет рус сол тар фил".split(),
}

_EVERY_NAME = "|".join(n for names in GIVEN_NAMES.values() for n in names)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEX = r"(?=[0-9A-Fa-f]*[0-9])(?=[0-9A-Fa-f]*[A-Fa-f])[0-9A-Fa-f]{16,}+"
_INTRODUCED = "|".join(INTRODUCTIONS)
#: Phone numbers: grouped 3-3-4, with a country code, in pairs, or with an area code that begins with zero.
_PHONES = "|".join((
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    r"\+[1-9](?:[ ./()-]{0,2}\d){7,14}(?!\.?\d)",
    r"0[1-9](?:[ .-]\d\d){4}(?![.-]?\d)",
    r"(?=(?:[ /()-]{0,2}\d){9,12}(?!\d))(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])\d{3,8}(?:[ -]\d{2,5}){0,2}(?![.-]?\d)"))
#: What each kind of entity looks like.  Earlier kinds win.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": rf"\b{_HEX}\b",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "card": r"(?<![\d-])\d{4}([ -]?)\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"(?<![\w+])(?<!\d[.,-])(?:{_PHONES})",
    "given": rf"(?=\p{{Lu}})(?<![\p{{L}}\d])(?:{_EVERY_NAME})(?![\p{{L}}\d])",
    "family": rf"(?=\p{{Lu}})(?:(?<=\b(?:{_EVERY_NAME}|{'|'.join(TITLES)})\.? )"
              rf"|(?<=\b(?:{_INTRODUCED}) (?:\p{{Lu}}\p{{Ll}}{{1,15}} )?))\p{{Lu}}\p{{Ll}}+(?![\p{{L}}\d])",
}
# Word boundaries and classes take in letters of every script.
PATTERNS = {kind: f"(?U){pattern}" for kind, pattern in PATTERNS.items()}
#: The kinds that can begin with a character, so that only these are tried
#: there.  Nothing begins within a word of small letters.
BEGINNINGS = {
    r"(?=[\p{Ll}\p{Lo}._%-])(?<!\p{Ll})": ("email", "secret"),
    r"(?=\p{Lu})": ("email", "key", "account", "secret", "given", "family"),
    r"(?=[\d(+])": ("email", "secret", "address", "card", "social", "phone"),
}
ENTITY = "(?U)" + "|".join(
    f"{start}(?:{'|'.join(f'(?:{PATTERNS[kind]})' for kind in kinds)})" for start, kinds in BEGINNINGS.items())


def _kind(mention: Column) -> Column:
    """The first kind whose pattern covers the whole mention.  What only its
    surroundings gave away is a family name."""
    found = F.lit(None).cast("string")
    for kind in reversed([k for k in PATTERNS if k != "family"]):
        found = F.when(mention.rlike(f"^(?:{PATTERNS[kind]})$"), F.lit(kind)).otherwise(found)
    return F.coalesce(found, F.lit("family"))


def _entity(kind: Column, mention: Column) -> Column:
    """What all spellings of an entity have in common."""
    bare = F.regexp_replace(mention, "[^0-9A-Za-z]", "")
    return F.when(kind == "phone", F.right(bare, F.lit(10))).when(kind.isin("email", "secret"), F.lower(mention)) \
        .when(kind.isin("card", "account", "social"), bare).otherwise(mention)


def _pick(options: list[str], number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (F.pmod(number, F.lit(len(options))) + 1).cast("int"))


def _surrogate(kind: Column, mention: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The mention's surrogate in the given attempt."""
    def draw(*place) -> Column:
        return F.xxhash64(F.lit(key), kind, entity, attempt, *place)

    def replaced(c: Column, i: Column) -> Column:
        # Places are counted from the end over letters and digits alone, so
        # that an entity is replaced alike in every spelling.
        place = F.length(F.regexp_replace(F.substr(mention, i + 1), r"[^0-9\p{L}]", ""))
        kept = F.when(kind == "phone", place > 10).when(kind == "key", i < 4).when(kind == "account", i < 2) \
            .when(kind == "email", i >= F.length(mention) - F.length(F.regexp_extract(mention, r"\.\p{L}+$", 0))) \
            .otherwise(F.lit(False))
        letter = F.char(97 + F.pmod(draw(place), F.when(kind == "secret", 6).otherwise(26)))
        return F.when(kept, c).when(c.rlike("[0-9]"), F.pmod(draw(place), F.lit(10)).cast("string")) \
            .when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c)

    spelled = F.array_join(F.transform(F.split(mention, ""), replaced), "")
    octets = F.concat_ws(".", *[(1 + F.pmod(draw(F.lit(n)), F.lit(254))).cast("string") for n in range(4)])
    given = mention
    for names in GIVEN_NAMES.values():
        shift = 1 + F.pmod(F.xxhash64(F.lit(key), F.lit(names[0])), F.lit(len(names) - 1))
        given = F.when(mention.isin(names), _pick(names, F.array_position(F.array(*map(F.lit, names)), mention) - 1 + shift)) \
            .otherwise(given)
    def built(script: str) -> Column:
        # Later attempts draw longer names, so there are always enough.
        parts = F.transform(F.sequence(F.lit(1), 2 + attempt), lambda n: _pick(NAME_PARTS[script], draw(n)))
        return F.initcap(F.array_join(parts, ""))

    family = F.when(mention.rlike(r"\p{IsCyrillic}"), built("cyrillic")).otherwise(built("latin"))
    return F.when(kind == "address", octets).when(kind == "given", given).when(kind == "family", family).otherwise(spelled)


def surrogate_table(mentions: DataFrame, key: str) -> DataFrame:
    """``(mention, kind, surrogate)`` for each distinct ``mention``."""
    kinds = mentions.select("mention").distinct().withColumn("kind", _kind(F.col("mention"))) \
        .withColumn("entity", _entity(F.col("kind"), F.col("mention")))
    kinds = write_through(kinds, "mentions")
    drawn = kinds.select("kind", "entity").distinct().withColumn("attempt", F.lit(0))
    real = kinds.select("kind", F.col("entity").alias("image")).where("kind != 'given'").distinct() \
        .withColumn("real", F.lit(True))
    same = Window.partitionBy("kind", "image").orderBy("attempt", "entity")
    while True:
        image = _surrogate(F.col("kind"), F.col("entity"), F.col("entity"), F.col("attempt"), key)
        tested = drawn.withColumn("image", image).join(real, ["kind", "image"], "left") \
            .withColumn("taken", F.col("real").isNotNull() | (F.row_number().over(same) > 1))
        tested = write_through(tested.select("kind", "entity", "attempt", "taken"), "surrogates")
        drawn = tested.select("kind", "entity", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))
        if tested.where("taken").isEmpty():
            break
    named = kinds.join(drawn, ["kind", "entity"])
    return named.select("mention", "kind", _surrogate(
        F.col("kind"), F.col("mention"), F.col("entity"), F.col("attempt"), key).alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all else stays.

    Use one secret ``key`` for all tables whose entities should match.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(ENTITY), F.lit(0))
    # The row key only brings a row its surrogates; rows that share one share them all.  With the text in it,
    # rows without an id don't.
    row_key = F.xxhash64(F.col(doc_id).cast("string"), F.col(text))
    # The outer form keeps Spark from searching every text again for a filter.
    mentions = docs.select(row_key.alias("row"), F.explode_outer(F.array_distinct(found)).alias("mention"))
    mentions = write_through(mentions.where("mention IS NOT NULL"), "row-mentions")
    table = write_through(surrogate_table(mentions, key), "surrogate-table")
    by_row = mentions.join(table, "mention").groupBy("row").agg(
        F.map_from_entries(F.collect_set(F.struct("mention", "surrogate"))).alias("_surrogates")) \
        .withColumnRenamed("row", "_surrogate_row")
    joined = docs.withColumn("_row_key", row_key).join(by_row, F.col("_row_key") == F.col("_surrogate_row"), "left")
    between = F.split(F.col(text), ENTITY, -1)
    replaced = F.array_join(F.zip_with(between, found, lambda plain, mention: F.concat(
        plain, F.coalesce(F.col("_surrogates")[mention], mention, F.lit("")))), "")
    result = F.when(F.col("_surrogates").isNull(), F.col(text)).otherwise(replaced)
    return joined.select(*[result.alias(c) if c == text else F.col(c) for c in docs.columns])
