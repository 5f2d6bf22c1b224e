"""Replacing personal data with keyed surrogates, in DataFrame functions only.

A detected entity is cut into parts that keep their meaning alone: a mailbox
and its domain, a given name and a surname.  Each distinct part of the corpus
gets one surrogate of its own kind, drawn from a keyed hash: letters stay
letters of their script, digits stay digits, a valid card number stays valid, a
given name keeps its gender.  Surrogates that meet another part's surrogate or
a real part are drawn again, so different people stay different and the same
person stays the same in every document.  Numbers of a fixed length can fill
their range, which would leave nothing to draw; they are permuted within it
instead.  Once a form of address or a common given name has shown a name, the
document's later mentions of its parts alone are replaced too.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.rows import keyed, stored

# Forms of address by gender; "x" leaves the gender open.
TITLES = {
    "m": ["Mr", "Mister", "Herr", "Herrn", "Señor", "Sr", "Monsieur", "господин", "г-н", "κύριος"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "госпожа", "г-жа", "κυρία"],
    "x": ["Dr", "Prof"],
}
# Letters and given names (male, female, either) of each script.
SCRIPTS = {
    "latin": {"letters": "abcdefghijklmnopqrstuvwxyz", "m": ["anton", "bruno", "carl", "david", "hugo", "leon", "oscar", "paul"],
              "f": ["anna", "bella", "clara", "diana", "helena", "laura", "olivia", "paula"], "x": ["alex", "kim", "robin", "sam"]},
    "cyrillic": {"letters": "абвгдежзиклмнопрстуфхцчшэюя", "m": ["антон", "борис", "иван", "павел"],
                 "f": ["анна", "вера", "ирина", "ольга"], "x": ["саша", "женя"]},
    "greek": {"letters": "αβγδεζηθικλμνξοπρστυφχψω", "m": ["γιωργος", "νικος", "πετρος"],
              "f": ["αννα", "ελενη", "μαρια"], "x": ["αλεξης"]},
}
# Common given names (male, female) that show a name without a form of address.
GIVEN_NAMES = {
    "m": ["Adam", "Ahmed", "Alexander", "Andreas", "Andrew", "Anthony", "Antonio", "Benjamin", "Brian", "Carlos", "Charles", "Christian",
          "Christopher", "Daniel", "David", "Edward", "Felix", "Fernando", "François", "Frederick", "George", "Hans", "Henry", "James", "Jean",
          "John", "Jonathan", "Joseph", "José", "Juan", "Jürgen", "Karl", "Kevin", "Klaus", "Luis", "Manuel", "Martin", "Matthew", "Michael",
          "Michel", "Miguel", "Mohammed", "Nicolas", "Oliver", "Pablo", "Patrick", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Richard",
          "Robert", "Samuel", "Stefan", "Steven", "Thomas", "Timothy", "William", "Wolfgang", "Александр", "Алексей", "Дмитрий", "Иван", "Сергей"],
    "f": ["Alice", "Amanda", "Andrea", "Angela", "Anna", "Barbara", "Brigitte", "Carmen", "Caroline", "Catherine", "Charlotte", "Christine",
          "Claudia", "Cristina", "Deborah", "Elena", "Elizabeth", "Emily", "Emma", "Fatima", "Françoise", "Hannah", "Helen", "Isabel", "Jennifer",
          "Jessica", "Julia", "Karen", "Katharina", "Laura", "Linda", "Lucia", "Margaret", "Maria", "Marie", "María", "Martha", "Mary", "Michelle",
          "Monica", "Monique", "Nathalie", "Nicole", "Olivia", "Patricia", "Petra", "Rachel", "Rebecca", "Sabine", "Sandra", "Sarah", "Sophie",
          "Stephanie", "Susan", "Teresa", "Ursula", "Victoria", "Анна", "Екатерина", "Елена", "Мария", "Ольга", "Татьяна"],
}
# Kinds whose length is fixed, so that a corpus can hold a large part of all there are.
PERMUTED = ["account", "card", "phone", "ssn"]
ROUNDS = 6
_GIVEN = "|".join(n for names in GIVEN_NAMES.values() for n in names)
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_NAME = r"\p{Lu}(?:\p{L}|['’-](?!s(?!\p{L})))+"
_MENTION = rf"(?<![\p{{L}}\p{{N}}]){_NAME}(?![\p{{L}}\p{{N}}])"
FORMS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?:\d{1,3}\.){3}\d{1,3}(?![.]?\d)",
    "secret": r"[0-9a-fA-F]{32,}",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "card": r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}",
    "name": rf"(?:(?:{_TITLE})\.?|{_GIVEN}) {_NAME}(?: {_NAME}){{0,2}}",
}
# Entities start and end at word ends; the first look-ahead passes over most positions at once.
ENTITY = r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}+(._%-])(?:" + "|".join(FORMS.values()) + r")(?![\p{L}\p{N}])"


def _alnum(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""))


def _part(kind, identity: Column, shown: Column, body: Column | None = None) -> Column:
    return F.struct(
        (kind if isinstance(kind, Column) else F.lit(kind).cast("string")).alias("kind"), identity.alias("identity"),
        (_alnum(shown) if body is None else body).alias("body"), shown.alias("shown"),
    )


def _literal(shown: Column) -> Column:
    return _part(None, F.lit(None).cast("string"), shown, F.lit(None).cast("string"))


def parts(entity: Column) -> Column:
    """An entity as the parts that are replaced, with the literal text between them (null kind)."""
    is_a = lambda form: entity.rlike(f"^(?:{FORMS[form]})$")
    cut = lambda pattern: (F.regexp_extract(entity, f"^({pattern})(.*)$", 1), F.regexp_extract(entity, f"^({pattern})(.*)$", 2))
    mailbox, domain = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    top = F.concat(F.lit("."), F.substring_index(domain, ".", -1))
    host = F.substring(domain, F.lit(1), F.char_length(domain) - F.char_length(top))
    title, names = cut(rf"(?:(?:{_TITLE})\.? )?")
    words = F.split(names, " ")
    gender = F.lit("x")
    for g in ("m", "f"):
        shown_by = F.when(title == "", words[0].isin(GIVEN_NAMES[g])).otherwise(F.rtrim(F.regexp_replace(title, r"\.", "")).isin(TITLES[g]))
        gender = F.when(shown_by, g).otherwise(gender)
    named = F.transform(words, lambda w, i: F.array(
        _literal(F.when(i == 0, "").otherwise(" ")),
        _part(F.when(i == F.size(words) - 1, "surname").otherwise(F.concat(F.lit("given-"), gender)), F.lower(w), w, F.lower(w)),
    ))
    prefix, number = cut(r"\+\d{1,3}[ .-]?(?=.*\d)")
    country, account = cut("[A-Z]{2}")
    return (
        F.when(entity.contains("@"), F.array(
            _part("mailbox", F.lower(entity), mailbox), _literal(F.lit("@")), _part("host", F.lower(host), host), _literal(top)))
        .when(is_a("ip"), F.array(_part("ip", entity, entity, entity)))
        .when(is_a("secret"), F.array(_part("secret", F.lower(entity), entity)))
        .when(is_a("account"), F.array(_literal(country), _part("account", _alnum(entity), account)))
        .when(is_a("card"), F.array(_part("card", _alnum(entity), entity)))
        .when(is_a("ssn"), F.array(_part("ssn", _alnum(entity), entity)))
        .when(is_a("name"), F.concat(F.array(_literal(title)), F.flatten(named)))
        .otherwise(F.array(_literal(prefix), _part("phone", _alnum(entity), F.when(prefix == "", entity).otherwise(number))))
    )


def _draw(key: str, attempt: int) -> Column:
    """The surrogate of (kind, identity, body) at an attempt: the body's characters, drawn anew from a keyed hash."""
    kind, body = F.col("kind"), F.col("body")
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, "identity", F.lit(str(attempt))), 512)
    number = lambda i: F.conv(F.substring(digest, (i * 3) % 126 + 1, F.lit(3)), 16, 10).cast("int")
    pick = lambda letters, i: F.substring(F.lit(letters), number(i) % len(letters) + 1, F.lit(1))

    def other(c: Column, i: Column) -> Column:
        fresh = F.when(kind == "secret", pick("0123456789abcdef", i)).when(c.rlike("[0-9]"), pick("0123456789", i))
        for script, in_script in (("cyrillic", r"\p{IsCyrillic}"), ("greek", r"\p{IsGreek}")):
            fresh = fresh.when(c.rlike(in_script), pick(SCRIPTS[script]["letters"], i))
        return fresh.when(c.rlike(r"\p{L}"), pick(SCRIPTS["latin"]["letters"], i)).otherwise(c)

    # Names and addresses can grow, so that short ones never run out of surrogates.
    longer = F.when(kind.isin("mailbox", "host", "surname"), F.concat(body, F.repeat(F.substring(body, -1, 1), F.lit(attempt // 2)))).otherwise(body)
    filled = F.array_join(F.transform(F.split(longer, ""), other), "")
    without_last = F.substring(filled, F.lit(1), F.char_length(filled) - 1)
    valid = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(without_last, d.cast("string"))),
                     lambda c: F.call_function("luhn_check", c))[0]
    octets = F.concat_ws(".", (number(F.lit(0)) % 223 + 1), *[number(F.lit(i)) % 256 for i in (1, 2, 3)])
    given = F.lit(None).cast("string")
    for script, in_script in (("latin", r"\p{IsLatin}"), ("cyrillic", r"\p{IsCyrillic}"), ("greek", r"\p{IsGreek}")):
        for g in ("m", "f", "x"):
            names = SCRIPTS[script][g]
            chosen = F.get(F.array(*map(F.lit, names)), number(F.lit(0)) % len(names))
            prefix = F.concat(F.lit(""), *[pick(SCRIPTS[script]["letters"], F.lit(i + 1)) for i in range(attempt)])
            given = F.when((kind == f"given-{g}") & body.rlike(in_script), F.concat(prefix, chosen)).otherwise(given)
    return (
        F.when(kind == "ip", octets)
        .when((kind == "card") & F.call_function("luhn_check", body), valid)
        .otherwise(F.coalesce(given, filled))
    )


def _permuted(key: str, body: Column) -> Column:
    """A keyed permutation of all texts with digits and letters in the same places: a Feistel network over their halves."""
    letters = SCRIPTS["latin"]["letters"]

    def moved(half: Column, other: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("\n", F.lit(key), turn.cast("string"), other), 512)

        def step(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(digest, (i * 5) % 120 + 1, F.lit(5)), 16, 10).cast("int")
            letter = F.substring(F.lit(letters), F.pmod(F.instr(F.lit(letters), c) - 1 + by, F.lit(26)) + 1, F.lit(1))
            return F.when(c.rlike("[0-9]"), F.pmod(c.try_cast("int") + by, F.lit(10)).cast("string")).when(c.rlike("[a-z]"), letter).otherwise(c)

        return F.array_join(F.transform(F.split(half, ""), step), "")

    middle = F.floor(F.char_length(body) / 2).cast("int")
    halves = F.struct(F.substring(body, F.lit(1), middle).alias("a"), F.substring(body, middle + 1, F.char_length(body)).alias("b"))
    turned = lambda s, turn: F.struct(s["b"].alias("a"), moved(s["a"], s["b"], turn).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turned, lambda s: F.concat(s["a"], s["b"]))


def _check_digit(number: Column) -> Column:
    """The digit that makes a card number valid."""
    return F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(number, d.cast("string"))))[0]


def permuted_numbers(real: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) of numbers of a fixed length.

    Different numbers get different surrogates even where every one there is
    occurs.  One in as many as there are of its length stays as it is.  The
    last digit of a card is as far from the valid one as before.
    """
    body, is_card = F.col("body"), F.col("kind") == "card"
    cut = real.withColumn("first", F.when(is_card, F.substring(body, F.lit(1), F.char_length(body) - 1)).otherwise(body))
    moved = cut.withColumn("surrogate", _permuted(key, F.col("first")))
    off = F.substring(body, -1, 1).try_cast("int") - _check_digit(F.col("first"))
    card = F.concat("surrogate", F.pmod(_check_digit(F.col("surrogate")) + off, F.lit(10)).cast("string"))
    return moved.select("kind", "identity", F.when(is_card, card).otherwise(F.col("surrogate")).alias("surrogate"))


def surrogate_table(found: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct (kind, identity): no two bodies of a kind share one."""
    parts = stored(found.where("kind is not null").groupBy("kind", "identity").agg(F.min("body").alias("body")), "entities")
    fixed = F.col("kind").isin(PERMUTED)
    return drawn_surrogates(parts.where(~fixed), key).unionByName(permuted_numbers(parts.where(fixed), key))


def drawn_surrogates(real: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) of parts that have room to spare: no two alike within a kind, none a real body."""
    bodies = real.select("kind", F.col("body").alias("surrogate"))
    todo, settled = real, None
    for attempt in count():
        drawn = todo.withColumn("surrogate", _draw(key, attempt)).join(bodies, ["kind", "surrogate"], "left_anti")
        if settled is not None:
            drawn = drawn.join(settled, ["kind", "surrogate"], "left_anti")
        first = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity"))
        new = stored(first.select("kind", "identity", "surrogate"), "surrogates")
        settled = new if settled is None else settled.unionAll(new)
        todo = stored(todo.join(new, ["kind", "identity"], "left_anti"), "entities-left")
        if todo.isEmpty():
            return settled


def _rendered() -> Column:
    """A part's surrogate in the written form of the part: its separators and capitals."""
    shown, surrogate = F.col("shown"), F.col("surrogate")
    upper = shown.rlike(r"\p{Lu}") & ~shown.rlike(r"\p{Ll}")
    letters = r"[^\p{L}\p{N}]"

    def replaced(c: Column, i: Column) -> Column:
        before = i - F.char_length(F.regexp_replace(F.substring(shown, F.lit(1), i), r"[\p{L}\p{N}]", ""))
        new = F.substring(surrogate, before + 1, F.lit(1))
        return F.when(c.rlike(letters), c).when(c.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    filled = F.array_join(F.transform(F.split(shown, ""), replaced), "")
    rest = F.substring(surrogate, F.char_length(F.regexp_replace(shown, letters, "")) + 1, F.lit(1 << 20))
    name = F.col("kind").startswith("given") | (F.col("kind") == "surname")
    text = F.when(F.col("kind") == "ip", surrogate).when(name, F.initcap(surrogate)).otherwise(F.concat(filled, rest))
    return F.when(upper & (F.char_length(shown) > 1), F.upper(text)).otherwise(text)


def _with_mentions(between: Column, names: Column) -> Column:
    """The texts between entities with the names of the entities before them replaced; ``names`` is (n, identity, piece) in order."""
    def replaced(w: Column, k: Column) -> Column:
        known = F.get(F.filter(names, lambda x: (x["identity"] == F.lower(w)) & (x["n"] < k)), F.lit(0))["piece"]
        return F.coalesce(F.when(w == F.upper(w), F.upper(known)).otherwise(F.initcap(known)), w)

    def mentions(s: Column, k: Column) -> Column:
        new = F.transform(F.regexp_extract_all(s, F.lit(_MENTION), F.lit(0)), lambda w: replaced(w, k))
        return F.array_join(F.zip_with(F.split(s, _MENTION), F.concat(new, F.array(F.lit(""))), lambda gap, w: F.concat(gap, w)), "")

    return F.when(F.size(names) == 0, between).otherwise(F.transform(between, mentions))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, plus ``n_entities``.

    Documents without personal data, null and empty texts among them, come
    back unchanged with ``n_entities`` 0 and are never shuffled.  Repeated rows
    get equal replacements.  Later mentions of a name do not count as entities.
    An existing column ``n_entities`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "n_entities"]
    rows = keyed(docs)
    text = F.col("doc.text")
    has = F.coalesce(text.rlike(ENTITY), F.lit(False))
    back = lambda new, n: [(new if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in columns] + [n.alias("n_entities")]

    entities = rows.where(has).select("at", F.posexplode(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).alias("n", "entity"))
    cut = entities.select("at", "n", parts(F.col("entity")).alias("parts"))
    found = stored(cut.select("at", "n", F.size("parts").alias("size"), F.posexplode("parts").alias("k", "part"))
                   .select("at", "n", "k", (F.col("k") == F.col("size") - 1).alias("last"), "part.*"), "found-entities")

    # The text between the parts has no surrogate, and so no part in the join.
    pieces = found.where("kind is not null").join(surrogate_table(found, key), ["kind", "identity"]).select(
        "at", "n", "k", "last", "kind", "identity", _rendered().alias("piece")
    ).unionByName(found.where("kind is null").select("at", "n", "k", "last", "kind", "identity", F.col("shown").alias("piece")))
    name = F.when(F.col("kind").startswith("given") | (F.col("kind") == "surname"), F.struct("n", "identity", "piece"))
    by_row = pieces.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("n", "k", "last", "piece"))).alias("pieces"),
                                      F.sort_array(F.collect_list(name)).alias("names"))
    changed = rows.where(has).select("*", F.split(text, ENTITY).alias("between")).join(by_row, "at").withColumn(
        "between", _with_mentions(F.col("between"), F.col("names")))
    joined = F.concat(F.col("between")[0], F.array_join(F.transform(
        "pieces", lambda p: F.concat(p["piece"], F.when(p["last"], F.get("between", p["n"] + 1)).otherwise(""))), ""))
    n = F.size(F.filter("pieces", lambda p: p["last"])).cast("bigint")
    return rows.where(~has).select(*back(text, F.lit(0).cast("bigint"))).unionAll(changed.select(*back(joined, n)))
