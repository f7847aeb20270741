"""Personal data replaced by surrogates.

Every e-mail address, number, network address, access key and titled name found in a text gives way to
an invented one of its kind, in the same format, script and gender.  The surrogate comes from
a keyed hash of what was found, so the same person or number has the same surrogate in all
documents and whatever the spelling.  Surrogates are checked against each other and against
everything found: where two would be equal, or one exists, another is drawn.

A name found by its title is also replaced where the same text mentions it without one.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlink.session import run_dir

_TITLE = "(?:Mr|MR|Mrs|MRS|Ms|MS|Miss|MISS|Herr|HERR|Frau|FRAU|Monsieur|Madame|Señor|Señora|Sr|Sra|Dr|DR|Prof|PROF|г-н|г-жа)"
#: Letters and digits, but no typographic punctuation or symbols.
_W = r"A-Za-z0-9À-\u1FFF\u2C00-\u2DFF\u3041-\uD7FF\uF900-\uFDFF\uFF10-\uFFDC"
#: Numbers and network addresses, in order of precedence.
_NUMBERS = [
    r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?[\w])",  # network address
    r"\d(?:[ -]?\d){12,18}(?!\w)",  # payment card or account number
    r"(?:\+?\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]?\d{4}(?!\w)",  # telephone
    r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,13}(?!\w)",  # international telephone
    r"\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)",  # short international telephone
    r"0\d(?:[ .-]\d\d){4}(?!\w)",  # telephone in groups of two
    r"\d{3}-\d{2}-\d{4}(?![\w-])",  # social security number
]
_CODES = [
    r"(?=[0-9a-fA-F]{1,4}:)(?=[a-fA-F:]*\d)(?:(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6}|(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4})(?![\w:])",  # network address, version 6
    r"AKIA[A-Z0-9]{16}(?!\w)",  # access key
    r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",  # bank account
]
#: One word of a name, such as Gray, McDonald, O'Brien, Hill-Lake or SMITH, or initials.
_NAME_WORD = r"(?:\p{Lu}(?:\p{L}+|(?=['’]\p{Lu}))(?:['’]\p{Lu}\p{L}+|-\p{Lu}\p{L}+)*|(?:\p{Lu}\.)+)"
_NAME = rf"{_TITLE}\.? {_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"
_EMAIL = rf"[{_W}._%+-]++@[{_W}-]+(?:\.[{_W}-]+)*\.\p{{L}}{{2,}}"
_SECRET_WORD = r"(?i:token|secret|password|passwd|key)[\"']?\s{0,2}[=:]\s{0,2}"
_SECRET = rf"(?<=[\"'])(?<={_SECRET_WORD}[\"'])[^\"'\s]{{8,}}(?=[\"'])"
#: A word "key" alone is common in prose and code: what follows it without quotes is a secret only with a digit.
_LONE_KEY = r"(?<!(?<![\w-])(?i:key)\s{0,2}[=:]\s{0,2})"
#: A value without quotes, up to white space; punctuation at its end belongs to the sentence.
_BARE_SECRET = (
    rf"(?<=[=:\s])(?<={_SECRET_WORD})(?:(?=\S*\d)|{_LONE_KEY})[^\"'\s=:][^\"'\s]{{7,}}(?<![.,;:!?)\]}}])"
)
#: Everything that is replaced.  Each kind is tried only where a word starts, and only after its first character.
PATTERN = (
    rf"(?<![{_W}])(?:(?=[+(\d])(?<!\d\.)(?<!\+)(?:{'|'.join(_NUMBERS)})|(?=[A-Z0-9a-f])(?:{'|'.join(_CODES)})"
    rf"|(?=[MHFSDPг]){_NAME}|(?<![._%+-]){_EMAIL})|{_SECRET}|{_BARE_SECRET}"
)

#: Invented names by role, gender and script.
NAMES: dict[str, str] = {
    "given f latin": "Alice Bella Clara Dora Emma Flora Greta Hanna Iris Julia Karla Laura Mara Nina Olga Paula Rosa Sara Tina Vera",
    "given m latin": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Max Noah Oscar Paul Ralf Simon Theo Victor",
    "surname latin": "Adler Brook Carver Dale Ellis Field Grant Hill Irving Jordan Keller Lake Mason North Parker Reed Stone Turner Vale Wood",
    "given f cyrillic": "Анна Вера Дарья Елена Жанна Зоя Инна Клара Лидия Мария Нина Ольга Раиса Софья Тамара",
    "given m cyrillic": "Антон Борис Вадим Глеб Денис Егор Захар Иван Кирилл Лев Матвей Олег Павел Роман Семён",
    "surname f cyrillic": "Белова Волкова Громова Дымова Ершова Жукова Зимина Козлова Лосева Морозова Орлова Попова Рогова Седова Титова",
    "surname m cyrillic": "Белов Волков Громов Дымов Ершов Жуков Зимин Козлов Лосев Морозов Орлов Попов Рогов Седов Титов",
}
_FEMALE = "^(?:Mrs|MRS|Ms|MS|Miss|MISS|Frau|FRAU|Madame|Señora|Sra|г-жа)"
_NEUTRAL = "^(?:Dr|DR|Prof|PROF)"
#: How names without a gendered title mostly end if they are a woman's.
_FEMALE_END = "[aаяAАЯ]$"


def _name_words(mention: Column) -> Column:
    return F.split(F.regexp_replace(mention, f"^{_TITLE}\\.? ", ""), " ")


def _one_gender(parts: DataFrame) -> DataFrame:
    """The parts with one gender for each given name: the one that most of its titles have, so a person keeps one name."""
    given = parts.where("kind like 'given%'")
    counts = given.groupBy("identity").agg(F.count_if(F.col("kind").startswith("given f")).alias("f"), F.count_if(F.col("kind").startswith("given m")).alias("m"))
    female = (F.col("f") > F.col("m")) | ((F.col("f") == F.col("m")) & F.col("identity").rlike(_FEMALE_END))
    found = counts.select("identity", F.when(female, "given f").otherwise("given m").alias("as"))
    kind = F.when(F.col("kind").startswith("given"), F.concat("as", F.expr("substring(kind, 8)"))).otherwise(F.col("kind"))
    return parts.join(found, "identity", "left").withColumn("kind", kind).drop("as")


def _parts(found: Column) -> Column:
    """What a mention names: an array of (kind, identity), one for each word of a name."""
    one = lambda kind, identity: F.array(F.struct(F.lit(kind).alias("kind"), identity.alias("identity")))
    script = F.when(found.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.when(found.rlike(_FEMALE), "f").when(~found.rlike(_NEUTRAL), "m")
    by_end = F.when(found.rlike(_FEMALE_END), "f").otherwise("m")
    words = _name_words(found)
    surname = F.when(script == "latin", F.lit("surname latin")).otherwise(F.concat(F.lit("surname "), F.coalesce(gender, by_end), F.lit(" cyrillic")))
    given = F.concat(F.lit("given "), F.coalesce(gender, F.lit("?")), F.lit(" "), script)
    name = F.transform(words, lambda w, i: F.struct(F.when(i + 1 == F.size(words), surname).otherwise(given).alias("kind"), F.lower(w).alias("identity")))
    return (
        F.when(found.contains("@"), one("email", F.lower(found)))
        .when(found.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), one("address", found))
        .when(found.rlike(r"^[\d +().-]+$"), one("number", F.regexp_replace(found, r"\D", "")))
        .when(found.rlike(f"^{_TITLE}\\.? \\p{{Lu}}"), name)
        .otherwise(one("code", found))
    )


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a string of digits; a valid card number's ends in 0."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(F.filter(each, lambda x: x.isNotNull()), F.lit(0), lambda a, x: a + x)


def _surrogate(key: str, kind: Column, identity: Column, attempt: Column) -> Column:
    """An invented identity of the same kind and format; another one for each attempt."""
    seed = F.concat_ws("|", F.lit(key), kind, identity, attempt.cast("string"))
    random = F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit("+")), 512))
    number = lambda i: F.conv(F.substring(random, i * 3 % 253 + 1, F.lit(3)), 16, 10).cast("int")
    pick = lambda chars, i: F.substring(F.lit(chars), number(i) % len(chars) + 1, F.lit(1))
    is_hex = identity.rlike("^[0-9a-f:]+$")

    def invented(c: Column, i: Column) -> Column:
        return (
            F.when(c.rlike("[0-9]"), pick("0123456789", i))
            .when(c.rlike("[a-z]"), F.when(is_hex, pick("abcdef", i)).otherwise(pick("abcdefghijklmnopqrstuvwxyz", i)))
            .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
            .when(c.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшэюя", i))
            .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", i))
            .otherwise(c)
        )

    shaped = lambda text: F.array_join(F.transform(F.split(text, ""), invented), "")
    # Formats with few values get longer from the third attempt on.
    longer = F.array_join(F.transform(F.sequence(F.lit(0), F.greatest(attempt - 2, F.lit(0))), lambda i: F.when(i > 0, pick("abcdefghijklmnopqrstuvwxyz", i + 70)).otherwise("")), "")
    email = F.concat(shaped(F.substring_index(identity, "@", 1)), longer, F.lit("@mail"), number(F.lit(80)).cast("string"), F.lit(".example.com"))
    address = F.concat_ws(".", *[(number(F.lit(i)) % 223 + 1).cast("string") for i in range(4)])
    kept = F.substring(identity, 1, 1)
    digits = F.concat(kept, shaped(F.expr("substring(identity, 2)")))
    body = F.expr("length(identity) - 1")
    card = F.substring(digits, F.lit(1), body)
    card = F.concat(card, ((10 - _luhn(F.concat(card, F.lit("0"))) % 10) % 10).cast("string"))
    number_like = F.when((F.length(identity) >= 13) & (_luhn(identity) % 10 == 0), card).otherwise(digits)
    code = F.when(identity.startswith("AKIA"), F.concat(F.lit("AKIA"), shaped(F.expr("substring(identity, 5)")))).otherwise(F.concat(shaped(identity)))
    out = F.when(kind == "email", email).when(kind == "address", address).when(kind == "number", number_like).when(kind == "code", code)

    def name(names: str) -> Column:
        # One name, then double names, and so on: there are always enough.
        every = F.array(*[F.lit(n) for n in names.split()])
        parts = F.sequence(F.lit(0), F.floor((attempt + 1) / 2).cast("int"))
        return F.array_join(F.transform(parts, lambda i: F.get(every, number(i) % F.size(every))), "-")

    for role, names in NAMES.items():
        out = out.when(kind == role, name(names))
    return out


def assign_surrogates(spark: SparkSession, identities: DataFrame, key: str, folder: str) -> DataFrame:
    """``kind, identity, surrogate`` for distinct (kind, identity) rows: no surrogate twice, none that was found."""
    now = identities.withColumn("attempt", F.lit(0))
    for step in count():
        drawn = now.select("kind", "identity", "attempt", _surrogate(key, F.col("kind"), F.col("identity"), F.col("attempt")).alias("surrogate"))
        drawn.write.parquet(f"{folder}/drawn-{step}")
        drawn = spark.read.parquet(f"{folder}/drawn-{step}")
        claims = drawn.select(F.lower("surrogate").alias("surrogate"), F.struct(F.lit(1).alias("drawn"), "kind", "identity").alias("by"))
        real = drawn.select(F.lower("identity").alias("surrogate"), F.struct(F.lit(0).alias("drawn"), "kind", "identity").alias("by"))
        disputed = claims.unionAll(real).groupBy("surrogate").agg(F.min("by").alias("by"), F.count("*").alias("n")).where("n > 1")
        lost = drawn.withColumn("surrogate", F.lower("surrogate")).join(disputed, "surrogate").where("by.drawn = 0 or by.kind <> kind or by.identity <> identity").select("kind", "identity", F.lit(1).alias("lost"))
        if lost.isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        now = drawn.join(lost, ["kind", "identity"], "left").select("kind", "identity", (F.col("attempt") + F.coalesce("lost", F.lit(0))).alias("attempt"))
    raise AssertionError("unreachable")


def _in_its_form(word: Column, name: Column) -> Column:
    """The name as initials or in capitals if the word is."""
    initial = F.concat(F.substring(name, 1, 1), F.lit("."))
    return F.when(word.endswith("."), initial).when(word == F.upper(word), F.upper(name)).otherwise(name)


def _rendered(mention: Column, names: Column) -> Column:
    """The mention with its identities replaced, in the mention's own format."""
    whole = names[0]
    so_far = lambda i: F.length(F.regexp_replace(F.substring(mention, F.lit(1), i + 1), r"\D", ""))
    digits = F.array_join(
        F.transform(F.split(mention, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(whole, so_far(i), F.lit(1))).otherwise(c)), ""
    )
    title = F.regexp_extract(mention, f"^{_TITLE}\\.? (?=\\p{{Lu}})", 0)
    names = F.when(title == "", names).otherwise(F.zip_with(_name_words(mention), names, _in_its_form))
    return F.when(mention.rlike(r"^[\d +().-]+$") & ~mention.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), digits).otherwise(F.concat(F.when(title != "", title).otherwise(""), F.array_join(names, " ")))


#: A word as in names, any other word, or what is between words.
_WORD = r"\p{Lu}(?:\p{L}+|(?=['’]\p{Lu}))(?:['’]\p{Lu}\p{L}+|-\p{Lu}\p{L}+)*|\p{L}+|\P{L}+"


def _without_titles(text: Column, names: Column) -> Column:
    """The text with each capitalised word that is one of the names replaced."""
    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    name = lambda w: F.when(w.rlike(r"^\p{Lu}"), _in_its_form(w, F.try_element_at(names, F.lower(w))))
    return F.when(names.isNull(), text).otherwise(F.array_join(F.transform(words, lambda w: F.coalesce(name(w), w)), ""))


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``; all other columns, and texts without personal data, unchanged.

    ``key`` is secret: with it, and only with it, a surrogate can be found from what it stands for.
    Null and empty texts stay as they are.  Texts are never shuffled unless they hold personal data.
    """
    folder = run_dir(spark, "surrogates")
    # Each text is searched once; from here on, those without personal data are only copied.
    mentions = F.coalesce(F.regexp_extract_all("text", F.lit(PATTERN), 0), F.array().cast("array<string>"))
    docs.select(F.struct("*").alias("row"), mentions.alias("mentions")).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    holding = rows.where(F.size("mentions") > 0)
    holding.select(F.md5("row.text").alias("text_key"), F.posexplode("mentions").alias("at", "mention")).write.parquet(f"{folder}/mentions")
    found = spark.read.parquet(f"{folder}/mentions")
    mentions = found.select("mention").distinct()
    parts = _one_gender(mentions.select("mention", F.posexplode(_parts(F.col("mention"))).alias("i", "part")).select("mention", "i", "part.*"))
    surrogates = assign_surrogates(spark, parts.select("kind", "identity").distinct(), key, folder)
    parts = parts.join(surrogates, ["kind", "identity"])
    rendered = parts.groupBy("mention").agg(F.array_sort(F.collect_list(F.struct("i", "surrogate"))).alias("s"))
    rendered = rendered.select("mention", _rendered(F.col("mention"), F.col("s.surrogate")).alias("new"))
    # Equal texts have equal mentions: one row for each place in a text.
    places = found.distinct().join(rendered, "mention")
    texts = places.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("at", "new"))).alias("s")).select("text_key", F.col("s.new").alias("new"))
    # A word that is both a given name and a surname in a text counts as the surname.
    names = found.join(parts.where("kind like 'given%' or kind like 'surname%'"), "mention")
    names = names.groupBy("text_key", "identity").agg(F.max(F.struct("kind", "surrogate")).alias("best"))
    names = names.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("identity", "best.surrogate"))).alias("names"))
    texts = texts.join(names, "text_key", "left")

    text = F.col("row.text")
    between = F.split(text, PATTERN, -1)
    joined = F.array_join(F.zip_with(between, "new", lambda a, b: F.concat(_without_titles(F.coalesce(a, F.lit("")), F.col("names")), F.coalesce(b, F.lit("")))), "")
    changed = holding.withColumn("text_key", F.md5(text)).join(texts, "text_key").select(F.col("row").withField("text", joined).alias("row"))
    return rows.where(F.size("mentions") == 0).select("row").unionAll(changed).select("row.*")
