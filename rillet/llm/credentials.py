"""Find secrets: assigned passwords and keys by pattern, other random strings by their letters.

Character Markov models are trained from labelled samples: one on ordinary identifiers and one on
random strings of each alphabet in which keys are written. A string is random if its likelihood
under the best of these exceeds that under the first far enough. The models have a fixed size, the
counts of pairs of characters, and become tables of log-likelihood ratios; scoring a string looks
its pairs up there. Nothing but the pair counts is shuffled.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.texts import whole

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
#: A string that could be a key: long, without blanks or punctuation.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
MIN_ASSIGNED = 6

#: Candidates hold this many different characters, with codes from the first to the last.
N_SYMBOLS, FIRST_CODE, LAST_CODE = 66, ord("+"), ord("z")
N_CODES = LAST_CODE - FIRST_CODE + 1
#: Each character is taken to have been followed this often by others, spread evenly over all.
PRIOR_PAIRS = 100
#: Bits by which a string must be likelier under a model of random strings.
MIN_BITS = 24.0
#: Random strings drawn for each alphabet.
DRAWN = 500
#: The alphabets of keys, from narrow to wide; a random string belongs to the first that spells it.
ALPHABETS = ("0-9a-f", "0-9A-F", "A-Z2-7", "0-9A-Za-z", "0-9A-Za-z+/", "0-9A-Za-z_-")
BASE_64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Matches are located in runs of this many, so that a text with very many isn't copied for each.
RUN = 512

#: Words of which identifiers are commonly made.
IDENTIFIER_WORDS = """
access account action active address array author batch block buffer build cache category change check class client
code color column command comment config connection content context control count create current data database date
default delete description device direction display document element enable error event execute extension factory
field file filter format function global group handler header height helper history image index info input instance
interface internal item iterator key language last layout length level limit line link list local location manager
map message method mode model module name network next node notification number object offset option order output
package page parameter parent parse password path pattern payment permission position previous primary process
product profile project property protocol provider public query random range read record reference register remove
render report request reset resource response result return role row schema search security select sequence server
service session setting size source stack start state status step storage stream string style subject submit summary
support system table target task template test text thread time timeout title token total transaction transfer type
unique update upload user valid value variable version view visible warning width window with write
""".split()


def _spans(text: Column, pattern: str, keep) -> Column:
    """Start and end, in characters, of the matches of ``pattern`` that ``keep`` accepts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern)
    state = lambda at, spans: F.struct(at.alias("at"), spans.alias("spans"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["between"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        kept = F.coalesce(keep(part["found"]), F.lit(False))
        return state(end, F.when(kept, F.concat(done["spans"], span)).otherwise(done["spans"]))

    def add_run(done: Column, run: Column) -> Column:
        return F.aggregate(run, state(done["at"], none), step,
                           lambda own: state(own["at"], F.concat(done["spans"], own["spans"])))

    parts = F.arrays_zip(between.alias("between"), found.alias("found"))
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(between) - 1) / RUN).cast("int")),
                       lambda i: F.slice(parts, i * RUN + 1, F.lit(RUN)))
    return F.aggregate(runs, state(F.lit(0), none), add_run, lambda done: done["spans"])


def drawn_samples(spark: SparkSession) -> DataFrame:
    """Random strings of every key alphabet, and ordinary ones that few texts may hold: names made
    of common words, numbers and rules of one repeated character. ``value`` and ``is_random``."""
    drawn = spark.range(DRAWN).select("id", F.sha2(F.col("id").cast("string"), 256).alias("hex"))
    wide = F.rtrim(F.base64(F.unhex("hex")), F.lit("="))
    base_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    random = F.array(F.col("hex"), F.upper("hex"), F.translate(wide, BASE_64, 2 * base_32),
                     F.translate(wide, "+/", ""), wide, F.translate(wide, "+/", "-_"))
    words = F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    word = lambda i: F.get(words, (i % len(IDENTIFIER_WORDS)).cast("int"))
    names = F.concat_ws("_", word(F.col("id")), word(F.col("id") * 7 + 3), word(F.col("id") * 11 + 5))
    symbol = F.substring(F.lit(BASE_64 + "-_"), (F.col("id") % N_SYMBOLS).cast("int") + 1, F.lit(1))
    ordinary = F.concat(_styles(names), F.array(
        F.abs(F.xxhash64("id")).cast("string"), F.repeat(symbol, F.lit(40))))
    return (drawn.select(F.explode(random).alias("value"), F.lit(True).alias("is_random"))
            .unionByName(drawn.select(F.explode(ordinary).alias("value"), F.lit(False).alias("is_random"))))


def _styles(name: Column) -> Column:
    """A name in the ways in which identifiers are written."""
    camel = F.replace(F.initcap(F.translate(name, "_/+-", "    ")), F.lit(" "), F.lit(""))
    return F.array(name, F.concat_ws("/", name, F.translate(name, "_", "-"), name),
                   F.concat(camel, camel), F.concat_ws("_", F.upper(name), F.upper(name)))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """Training strings: ``value`` and ``is_random``.

    Random are strings drawn from the alphabets of keys. Ordinary are the long strings of the texts
    themselves, in each style of writing, unless a pattern takes them for a secret or one or two
    letters stand between digits or digits between letters, as they do in keys.
    """
    text = whole(F.col("text"))
    values = F.array_distinct(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)))
    keylike = f"^({ACCESS_KEY}|{HEX_RUN})$|[0-9][A-Za-z]{{1,2}}[0-9]|[A-Za-z][0-9]{{1,2}}[A-Za-z]"
    ordinary = (documents.select(F.explode(values).alias("value")).where(~F.col("value").rlike(keylike))
                .select(F.explode(_styles(F.col("value"))).alias("value"), F.lit(False).alias("is_random")))
    return ordinary.unionByName(drawn_samples(documents.sparkSession))


def train_ratios(samples: DataFrame) -> list[list[float]]:
    """For every alphabet with random samples, the log2 ratios of its model's pair probabilities to
    those of ordinary strings, by first and second character code.

    ``samples`` has ``value`` and ``is_random``. The counts that come back number at most one per
    model and pair of characters, however many samples there are. ``PRIOR_PAIRS`` keeps unseen
    pairs, and a model without samples, finite.
    """
    alphabet = F.coalesce(*[F.when(F.col("value").rlike(f"^[{letters}]+$"), i)
                            for i, letters in enumerate(ALPHABETS)], F.lit(len(ALPHABETS)))
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1),
                        lambda i: F.substring("value", i, F.lit(2)))
    counted = (samples.where("value rlike '^[A-Za-z0-9+/_-]{2,}$'")
               .select(F.when(F.col("is_random"), alphabet).otherwise(-1).alias("model"),
                       F.explode(pairs).alias("pair"))
               .groupBy("model", "pair").count().collect())
    seen = {-1: np.zeros((N_CODES, N_CODES))}
    for row in counted:
        first, second = (ord(c) - FIRST_CODE for c in row["pair"])
        seen.setdefault(row["model"], np.zeros((N_CODES, N_CODES)))[first, second] = row["count"]
    likely = {model: np.log2((n + PRIOR_PAIRS / N_SYMBOLS) / (n.sum(1, keepdims=True) + PRIOR_PAIRS))
              for model, n in seen.items()}
    ordinary = likely.pop(-1)
    return [np.round(likely[model] - ordinary, 3).ravel().tolist() for model in sorted(likely)]


def _bits(value: Column, ratios: list[list[float]]) -> Column:
    """How much likelier the value is as a random string of the alphabet that suits it best."""
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1))) - FIRST_CODE
    tables = F.from_json(F.lit(json.dumps(ratios)), "array<array<double>>")
    pairs = F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * N_CODES + code(i + 1))
    return F.array_max(F.transform(tables, lambda table: F.aggregate(
        pairs, F.lit(0.0), lambda total, pair: total + F.get(table, pair))))


def find_secrets(documents: DataFrame, ratios: list[list[float]]) -> DataFrame:
    """The documents with ``assigned``, ``access``, ``hex`` and ``random`` spans added.

    Each is an array of ``start`` and ``end`` in characters of the whole text, in order; columns
    of these names are replaced, others stay. ``random`` holds strings the models take for random
    which no pattern covers. Null and empty texts have none. Repeated rows are answered alike.
    """
    text = whole(F.col("text"))
    long_enough = lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= MIN_ASSIGNED
    always = lambda m: m.isNotNull()
    covered = lambda s: F.exists(F.concat("assigned", "access", "hex"),
                                 lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return (documents.withColumn("assigned", _spans(text, ASSIGNED, long_enough))
            .withColumn("access", _spans(text, ACCESS_KEY, always))
            .withColumn("hex", _spans(text, HEX_RUN, always))
            .withColumn("random", _spans(text, CANDIDATE, lambda m: _bits(m, ratios) >= MIN_BITS))
            .withColumn("random", F.filter("random", lambda s: ~covered(s))))


#: Kinds of spans in the order in which equal starts are listed.
KINDS = (("assign", "assigned"), ("access", "access"), ("hex", "hex"), ("random", "random"))


def _tagged(place: int, name: str, spans: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"], F.lit(place).alias("kind"),
        F.concat_ws(":", F.lit(name), s["start"], s["end"]).alias("said")))


def span_list(kinds: tuple[tuple[str, str], ...] = KINDS) -> Column:
    """The spans as ``kind:start:end``, by start and then kind, joined by commas."""
    tagged = [_tagged(place, name, column) for place, (name, column) in enumerate(kinds)]
    return F.array_join(F.transform(F.array_sort(F.concat(*tagged)), lambda s: s["said"]), ",")
