"""Replacing personal data and secrets by keyed surrogates of the same kind, script and format.

The same entity gets the same surrogate in every text, however it is formatted there, and two
entities never share one.  Surrogates are worked out from a hash of the key and the entity, so
texts are rewritten where they stand; only the few entities whose surrogates clash are looked up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.links import Scratch
from ledgerlake.llm.quality import STOP_WORDS
from ledgerlake.llm.text import let

TITLES_MALE = "Mr|Mister|Sir|Herr|Monsieur|Señor|Don|г-н|господин"
TITLES_FEMALE = "Mrs|Ms|Miss|Madam|Frau|Madame|Mademoiselle|Señora|Señorita|Doña|г-жа|госпожа"

TITLES = f"{TITLES_MALE}|{TITLES_FEMALE}|Dr|Dra|Doctor|Doctora|Docteur|Doktor|Prof|Professor|Professeur|Profesor|Profesora|доктор|профессор"

#: Common given names; persons are known by them where they have no title.
GIVEN_MALE = (
    "Alexander|Andreas|Andrew|Antonio|Bernard|Brian|Carlos|Charles|Christian|Christopher|Daniel|David|Diego|Edward|Fernando|François|"
    "George|Günther|Hans|Heinrich|Henri|Jack|Jacques|James|Javier|Jean|John|José|Joseph|Juan|Jürgen|Karl|Kevin|Klaus|Laurent|Luis|"
    "Manuel|Martin|Matthew|Michael|Michel|Miguel|Nicolas|Pablo|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|Stefan|Steven|"
    "Thomas|William|Wolfgang|Алексей|Андрей|Владимир|Дмитрий|Иван|Михаил|Сергей"
)
GIVEN_FEMALE = (
    "Amanda|Ana|Andrea|Angela|Anna|Anne|Barbara|Birgit|Brigitte|Camille|Carmen|Catherine|Charlotte|Claudia|Elena|Elizabeth|Emily|Emma|"
    "Françoise|Gabriele|Heike|Helen|Ingrid|Isabel|Isabelle|Jane|Jennifer|Jessica|Julia|Karen|Katharina|Laura|Linda|Lucía|Margaret|María|"
    "Marie|Mary|Monika|Nathalie|Nicole|Olivia|Patricia|Petra|Pilar|Rebecca|Renate|Rosa|Ruth|Sabine|Sandra|Sarah|Sophie|Stefanie|Susan|"
    "Susanne|Teresa|Ursula|Анна|Елена|Екатерина|Мария|Наталья|Ольга|Татьяна"
)

_NO_WORD = rf"(?!(?:{'|'.join(w.capitalize() for w in STOP_WORDS)})(?![\p{{L}}]))"
_NAME = rf"{_NO_WORD}(?:\p{{Lu}}\.(?= \p{{Lu}})|\p{{Lu}}[\p{{L}}-]++(?:'(?!s(?!\p{{L}}))[\p{{L}}-]++)*+)"
_PARTICLES = "de|del|della|der|di|du|la|le|les|los|las|san|van|von|des|da|dos|y"
#: Where the kind of street stands in an address: after the name, inside it, or before it.
STREETS_AFTER = "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Square|Court|Way|Place|Terrace|Close|Crescent"
STREETS_INSIDE = "straße|strasse|str\\.|weg|platz|gasse|allee|ufer|damm"
STREETS_BEFORE = "rue|avenue|boulevard|place|chemin|impasse|quai|allée"
STREETS_BEFORE_NAMES = "Calle|Avenida|Avda\\.|Plaza|Paseo|Carrera|Camino"
#: A date is no phone number, though it can start like one.
_NO_DATE = r"(?!\d{1,2}[./-]\d{1,2}[./-](?:\d{4}|\d{2}(?![ ./-]?\d)))"
#: The words before the random part of a key, as in sk_live_.
_KEY_PREFIX = r"(?:[A-Za-z]{2,10}[-_]){1,3}"

#: Each kind with its pattern, the more specific ones first.  All start where no word is going on.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++(?<=\p{L}{2})",
    "secret": r"(?:(?=\p{L}*[-_]?\p{L}*\d)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|(?:sk|pk|ghp|AKIA|ASIA|AIza)[-_]?[0-9A-Za-z]{16,}+)"
    rf"|{_KEY_PREFIX}(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[0-9A-Za-z]{{16,}}+)(?![\p{{L}}\p{{N}}])",
    "address": r"(?<!\.)\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?[\p{L}\p{N}])",
    "account": r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|[A-Z]{2}\d{2}[0-9A-Z]{11,30})(?![\p{L}\p{N}])",
    # United States, Spain, Britain, France
    "identity": r"(?:\d{3}-\d{2}-\d{4}|(?:\d{8}|[XYZ]-?\d{7})-?[A-Z]|[A-Z]{2} ?\d{2} ?\d{2} ?\d{2} ?[A-D]"
    r"|[12] \d{2} \d{2} \d[\dAB] \d{3} \d{3}(?: \d{2})?)(?![\p{L}\p{N}]|-\d)",
    # By country code, area code in brackets or leading zero, the digits grouped in any way; or in groups of 3, 3 and 3 or 4.
    "phone": rf"(?:(?:\+|00)[1-9](?:[ ./()-]{{0,2}}\d){{7,14}}|\(\d{{2,5}}\)(?:[ ./-]?\d){{6,10}}|{_NO_DATE}0[1-9](?:[ ./-]?\d){{7,10}}"
    r"|\d{3}[ .-]\d{3}[ .-]\d{3,4})(?![\p{L}\p{N}])",
    "person": rf"(?:(?:(?:{TITLES})\.? ){{1,3}}(?!(?:{TITLES})\b){_NAME}(?: (?:(?:{_PARTICLES}) )*+{_NAME})*+"
    rf"|(?:{GIVEN_MALE}|{GIVEN_FEMALE})(?:-\p{{Lu}}\p{{L}}++)?(?: (?:(?:{_PARTICLES}) )*+{_NAME})++)",
    "street": rf"(?:\d{{1,5}}[A-Za-z]? (?:\p{{Lu}}[\p{{L}}'-]*+ ){{1,4}}?(?:{STREETS_AFTER})(?!\p{{L}})|\p{{Lu}}[\p{{L}}-]*(?:{STREETS_INSIDE}) \d{{1,4}}[a-z]?(?![\p{{L}}\p{{N}}])"
    rf"|\d{{1,4}}(?: bis| ter)?,? (?:{STREETS_BEFORE}) (?:(?:{_PARTICLES}) )*+(?:[ld]')?\p{{Lu}}[\p{{L}}-]++(?: \p{{Lu}}[\p{{L}}-]++)*+"
    rf"|(?:{STREETS_BEFORE_NAMES}) (?:(?:{_PARTICLES}) )*+\p{{Lu}}[\p{{L}}-]++(?: (?:(?:{_PARTICLES}) )*+\p{{Lu}}[\p{{L}}-]++)*+,? \d{{1,4}}(?![\p{{L}}\p{{N}}]))",
}
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"
_LEADS = f"{TITLES}|{GIVEN_MALE}|{GIVEN_FEMALE}"
_INITIALS = "".join(sorted({t[0] for t in _LEADS.split("|")}))
#: Every text with an entity matches this, which is much faster to tell.
MAYBE = rf"[0-9@]|(?=[{_INITIALS}])(?:{_LEADS})[ .-]"
_IS_TITLE = rf"^(?:{TITLES})\.?$"

#: Sixteen letters of each script that has no upper case.
CASELESS = {
    "Han": "明华英文国建平志伟芳秀丽强军杰娟", "Hiragana": "あいうえおかきくけこさしすせそた", "Katakana": "アイウエオカキクケコサシスセソタ",
    "Hangul": "김이박최정강조윤장임한오서신권황", "Arabic": "ابتثجحدرسصطعفقكل", "Hebrew": "אבגדהוזחטיכלמנסע",
    "Devanagari": "कखगघचछजझटठडढतथदध", "Thai": "กขคงจฉชซญดตถทนบป",
}

#: Syllables of invented names.
LATIN = "ba be bo da de do fa fe ga go ka ke la le li lo ma me mi mo na ne no pa ra re ri ro sa se so ta te to va vi"
CYRILLIC = "ба бе бо да де до га го ка ке ла ле ли ло ма ме ми мо на не но па ра ре ри ро са се со та те то ва ви фа фе"


def kind_of(entity: Column) -> Column:
    kinds = [*PATTERNS][::-1]
    return reduce(lambda rest, k: F.when(F.rlike(entity, F.lit(f"^(?:{PATTERNS[k]})$")), k).otherwise(rest), kinds, F.lit(""))


def canonical(entity: Column) -> Column:
    """What an entity is, however it is written: its kind and its characters without formatting."""
    dropped = lambda kind: (
        F.when(kind.isin("account", "identity", "phone"), "[^0-9A-Za-z]").when(kind == "person", rf"^(?:(?:{TITLES})\.? )+").otherwise(r"\.(?= )")
    )
    plain = lambda kind: F.regexp_replace(entity, dropped(kind), F.lit(""))
    return let(kind_of(entity), lambda kind: F.concat(kind, F.lit(" "), F.lower(plain(kind))))


def _number(digits: Column, at: int) -> Column:
    """Two hexadecimal digits as a number."""
    return F.conv(F.substring(digits, 2 * at + 1, 2), 16, 10).cast("int")


def letter_for(digits: Column) -> Column:
    """A letter for each hexadecimal digit."""
    return F.translate(digits, "0123456789abcdef", "bcdfghklmnprstvz")


def _recoded(value: Column, digits: Column) -> Column:
    """Digits become other digits and letters other letters of the same case; the rest stays.

    ``digits`` are hexadecimal; as many are drawn from them as there are characters to change.
    Hexadecimal values stay so, and letters without case become others of their script.
    """
    is_hex = F.rlike(value, F.lit("^[0-9A-Fa-f]+$"))

    def step(done: Column, char: Column) -> Column:
        drawn = F.substr(done["digits"], done["n"], F.lit(1))
        place = F.conv(drawn, 16, 10).cast("int") + 1
        caseless = reduce(
            lambda rest, script: F.when(F.rlike(char, F.lit(rf"\p{{Is{script}}}")), F.substr(F.lit(CASELESS[script]), place, F.lit(1))).otherwise(rest),
            CASELESS, F.when(F.rlike(char, F.lit(r"\p{L}")), letter_for(drawn)),
        )
        letter = F.when(is_hex, F.translate(drawn, "0123456789", "abcdefabcd")).otherwise(letter_for(drawn))
        new = (
            F.when(F.rlike(char, F.lit("[0-9]")), F.translate(drawn, "abcdef", "246813"))
            .when(char != F.upper(char), letter)
            .when(char != F.lower(char), F.upper(letter))
            .otherwise(caseless)
        )
        return F.struct(
            F.concat(done["text"], F.coalesce(new, char)).alias("text"), (done["n"] + new.isNotNull().cast("int")).alias("n"), done["digits"].alias("digits")
        )

    more = F.transform(F.sequence(F.lit(1), F.length(value).cast("int")), lambda i: F.when(i % 128 == 0, F.sha2(F.concat_ws("|", digits, i), 512)))
    drawn = F.when(F.length(value) < 128, digits).otherwise(F.concat(digits, F.array_join(more, "")))
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("n"), drawn.alias("digits"))
    return F.aggregate(F.split(value, ""), start, step, lambda done: done["text"])


def _check_sum(number: Column) -> Column:
    """The sum that a payment card's last digit brings to a multiple of ten."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    kept = F.transform(F.array_remove(digits, ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(kept, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def _valid(new: Column, entity: Column) -> Column:
    """A new account number; card numbers keep the remainder of their check sum, so valid ones stay valid."""
    start = F.substr(new, F.lit(1), F.length(new) - 1)
    last = F.pmod(_check_sum(entity) - _check_sum(F.concat(start, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(F.rlike(new, F.lit("^[A-Z]")), new).otherwise(F.concat(start, last))


def _invented(drawn: Column, cyrillic: Column, ending: Column | str = "") -> Column:
    """An invented name in one of two scripts."""
    syllables = F.split(F.when(cyrillic, CYRILLIC).otherwise(LATIN), " ")
    spelled = let(syllables, lambda known: F.concat(*[F.element_at(known, _number(drawn, i) % F.size(known) + 1) for i in range(4)]))
    return F.initcap(F.concat(spelled, F.lit(ending) if isinstance(ending, str) else ending))


def _person(entity: Column, secret: Column, attempt: Column) -> Column:
    """Same title; the family name depends on the old one only, given names also on the gender.

    Each further attempt makes the family name longer.
    """
    words = F.split(entity, " ")
    female = F.rlike(entity, F.lit(rf"^(?:(?:{TITLES_FEMALE})\.? |(?:(?:{TITLES})\.? )*(?:{GIVEN_FEMALE})(?!\p{{L}}))"))

    def name(word: Column, at: Column) -> Column:
        family = at == F.size(words) - 1
        drawn = F.sha2(F.concat_ws("|", secret, F.lower(word), family.cast("string"), F.when(family, attempt).otherwise(0)), 512)
        cyrillic = F.rlike(word, F.lit(r"\p{IsCyrillic}"))
        longer = lambda d: F.when(cyrillic, F.repeat(F.lit("ро"), attempt)).otherwise(F.repeat(F.translate(F.substr(d, F.lit(9), F.lit(1)), "0123456789abcdef", "aeiouaeiouaeioua"), attempt))
        ending = lambda d: F.when(family, longer(d)).when(cyrillic, F.when(female, "на").otherwise("н")).otherwise(F.when(female, "na").otherwise("n"))
        return (
            F.when(F.rlike(word, F.lit(_IS_TITLE)) | F.rlike(word, F.lit(rf"^(?:{_PARTICLES})$")), word)
            .when(F.rlike(word, F.lit(r"^\p{Lu}\.$")), F.concat(F.upper(letter_for(F.substr(drawn, F.lit(1), F.lit(1)))), F.lit(".")))
            .otherwise(let(drawn, lambda d: _invented(d, cyrillic, ending(d))))
        )

    return F.array_join(F.transform(words, name), " ")


def _street(entity: Column, secret: Column, digits: Column) -> Column:
    """Another house number and an invented name; the kind of street and small words stay."""
    kinds = F.lit(rf"^(?:{STREETS_AFTER}|{STREETS_BEFORE_NAMES}),?$")

    def word(old: Column, at: Column) -> Column:
        drawn = F.sha2(F.concat_ws("|", digits, at), 512)
        end = F.regexp_extract(old, rf"(?:{STREETS_INSIDE})?,?$", 0)
        return (
            F.when(F.rlike(old, F.lit("^[0-9]")), F.concat((_number(drawn, 0) % 99 + 1).cast("string"), F.regexp_extract(old, "[^0-9]*$", 0)))
            .when(F.rlike(old, kinds) | ~F.rlike(old, F.lit(r"^(?:[ld]')?\p{Lu}")), old)
            .otherwise(F.concat(_invented(drawn, F.rlike(old, F.lit(r"\p{IsCyrillic}"))), end))
        )

    return F.array_join(F.transform(F.split(entity, " "), word), " ")


def surrogate(entity: Column, secret: str, attempt: Column) -> Column:
    """The replacement for an entity; further attempts give others, for when one is taken."""
    key = F.lit(secret)
    #: What stays as it is: the country of a phone or account number, the words before a key.
    heads = {"phone": r"^\+\d{1,3}(?=[ .(-])", "account": "^[A-Z]{2}", "secret": rf"^{_KEY_PREFIX}"}

    def recoded(kind: Column, d: Column) -> Column:
        pattern = reduce(lambda rest, k: F.when(kind == k, heads[k]).otherwise(rest), heads, F.lit("^"))
        is_email = kind == "email"
        domain = F.regexp_extract(entity, r"@(.*)\.", 1)
        changed = F.when(is_email, F.array(F.substring_index(entity, "@", 1), domain))
        drawn = F.array(d, F.sha2(F.concat_ws("|", key, F.lower(domain)), 512))
        parts = lambda head: F.zip_with(F.coalesce(changed, F.array(F.substr(entity, F.length(head) + 1))), drawn, lambda v, x: F.when(v.isNotNull(), _recoded(v, x)))
        # A single letter has few others, so further attempts make the name before the @ longer.
        more = F.lower(letter_for(F.substr(F.reverse(d), F.lit(1), attempt)))
        return let(F.coalesce(F.regexp_substr(entity, pattern), F.lit("")), lambda head: let(parts(head), lambda new: F.when(
            is_email, F.concat(new[0], more, F.lit("@"), new[1], F.regexp_extract(entity, r"\.[^.]*$", 0))
        ).otherwise(F.concat(head, new[0]))))

    by_kind = lambda kind, d: (
        F.when(kind == "address", F.concat_ws(".", *[_number(d, i) % 254 + 1 for i in range(4)]))
        .when(kind == "person", _person(entity, key, attempt))
        .when(kind == "street", _street(entity, key, d))
        .otherwise(let(recoded(kind, d), lambda new: F.when(kind == "account", _valid(new, entity)).otherwise(new)))
    )
    digits = F.sha2(F.concat_ws("|", key, canonical(entity), attempt), 512)
    return let(kind_of(entity), lambda kind: let(digits, lambda d: by_kind(kind, d)))


def _retries(entities: DataFrame, secret: str, steps: Scratch) -> DataFrame:
    """name and attempt of the entities whose first surrogate is taken.

    A surrogate is taken if it is itself an entity of some text, if an earlier attempt gave it away or if a
    smaller name has it in the same attempt.  ``entities`` has a row per canonical name.  Only
    entities without a surrogate of their own try again.
    """
    spark = entities.sparkSession
    todo, done, attempt, least, stuck = entities, None, 0, float("inf"), 0
    while True:
        # By number, so that hashing and spelling are spread over tasks however few bytes there are.
        spread = todo.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name")
        tried = steps.keep(spread.withColumn("new", let(surrogate(F.col("entity"), secret, F.lit(attempt)), canonical)), "tried")
        free = tried.groupBy("new").agg(F.min("name").alias("name")).join(entities.select(F.col("name").alias("new")), "new", "left_anti")
        if done is not None:
            free = free.join(done.select("new"), "new", "left_anti")
        free = free.select("new", "name", F.lit(attempt).alias("attempt"))
        done = steps.keep(free if done is None else done.union(free), "done")
        todo = steps.keep(tried.join(done.select("name"), "name", "left_anti").select("name", "entity"), "todo")
        left = todo.count()
        if not left:
            return done.where("attempt > 0").select("name", "attempt")
        stuck = 0 if left < least else stuck + 1
        if stuck == 10:
            raise RuntimeError(f"{left} entities have no surrogate of their own: too many share one format")
        least, attempt = min(least, left), attempt + 1


def _joined(parts: Column, new: Column) -> Column:
    """The parts of a text with what comes between them; there is one part more."""
    return F.array_join(F.flatten(F.zip_with(parts, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _names(old: Column, new: Column) -> Column:
    """Each name in the persons of a text, with its surrogate."""
    both = F.filter(F.zip_with(old, new, lambda a, b: F.struct(a.alias("old"), b.alias("new"))), lambda e: F.rlike(e["old"], F.lit(rf"^(?:{_LEADS})(?:\.? |-)[^@0-9]*$")))
    words = F.flatten(F.transform(both, lambda e: F.zip_with(
        F.split(e["old"], " "), F.split(e["new"], " "), lambda a, b: F.struct(a.alias("old"), b.alias("new")))))
    return F.filter(words, lambda w: ~F.rlike(w["old"], F.lit(rf"{_IS_TITLE}|^(?:{_PARTICLES})$|\.$")) & ~F.lower(w["old"]).isin(STOP_WORDS))


def _without_names(text: Column, names: Column) -> Column:
    """The text with the names replaced where they stand without a title."""
    olds = F.array_join(F.array_distinct(F.transform(names, lambda w: w["old"])), "|")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), olds, F.lit(r")(?![\p{L}\p{N}])"))
    new = lambda found: F.filter(names, lambda w: w["old"] == found)[0]["new"]
    return let(pattern, lambda p: _joined(F.split(text, p), F.transform(F.regexp_extract_all(text, p, F.lit(0)), new)))


def replace_entities(docs: DataFrame, secret: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced by its surrogate.

    Emails, secrets, internet addresses, account and card numbers, identity numbers, phone numbers, streets
    with a house number, and persons with a title or a common given name are found in the whole
    text, and the names of those persons also where they stand alone in the same text.  All rows
    and other columns stay as they are, as do null texts and texts without entities; equal texts
    stay equal.  The same ``secret`` gives the same surrogates in every run over the same
    documents; without it they can't be traced back.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    maybe = F.coalesce(F.rlike(text, F.lit(MAYBE)), F.lit(False))
    steps = Scratch(docs.sparkSession)
    free = "_" * max(map(len, docs.columns))  # makes column names that docs don't have
    by_text, attempts_of = f"text{free}", f"attempts{free}"
    # In two steps, or a text would go along with each of its entities.
    in_text = docs.where(maybe).select(F.xxhash64(text).alias(by_text), found.alias("found")).select(by_text, F.explode("found").alias("entity"))
    in_text = in_text.withColumn("name", canonical(F.col("entity")))
    entities = steps.keep(in_text.groupBy("name").agg(F.min("entity").alias("entity")), "entities")
    retries = _retries(entities, secret, steps)
    attempts = F.lit(None).cast("map<string,int>")
    if not retries.isEmpty():
        own = in_text.select(by_text, "name").distinct().join(retries, "name").groupBy(by_text)
        own = steps.keep(own.agg(F.map_from_entries(F.collect_list(F.struct("name", "attempt"))).alias(attempts_of)), "attempts")
        # Texts without entities match nothing; numbers of their own keep them from sharing a task.
        place = F.when(maybe, F.xxhash64(text)).otherwise(F.monotonically_increasing_id())
        docs, attempts = docs.withColumn(f"place{free}", place).join(own, F.col(f"place{free}") == own[by_text], "left"), F.col(attempts_of)
    steps.drop("entities", "tried", "done", "todo")
    attempt = lambda entity: F.coalesce(F.try_element_at(attempts, canonical(entity)), F.lit(0))
    new = lambda entity: let(attempt(entity), lambda n: surrogate(entity, secret, n))
    between = lambda names: F.transform(
        F.split(F.col(text), ANY), lambda part: F.when(F.size(names) > 0, _without_names(part, names)).otherwise(part)
    )
    rebuilt = lambda old: let(F.transform(old, new), lambda n: let(_names(old, n), lambda names: _joined(between(names), n)))
    with_new = let(found, lambda old: F.when(F.size(old) > 0, rebuilt(old)).otherwise(F.col(text)))
    return docs.withColumn(text, F.when(maybe, with_new).otherwise(F.col(text))).drop(by_text, attempts_of, f"place{free}")
