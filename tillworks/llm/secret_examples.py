"""Synthetic labelled findings for bootstrapping the secret scanner until reviewed findings exist.

Values are generated from a hash of the row number, in the formats of credentials and common false
positives. The words in each value and its context come from the dictionary of the corpus to be scanned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.secret_scan import (
    CREDENTIAL_WORDS,
    NON_SECRET_WORDS,
    SecretModel,
    get_frequent_words,
    train_secret_model,
)
from tillworks.scratch import materialize

NUM_EXAMPLES = 6_000
FALLBACK_WORDS = "account after between change first information number other service there value with".split()

# SQL templates by value format, over random `hex`, `mixed` and `digits` strings, a `width` and words `w1` to `w4`.
VALUE_TEMPLATES = {
    "key": [
        "left(mixed, width)",
        "left(base64(unhex(hex)), width)",
        "concat('AKIA', upper(left(mixed, 16)))",
        "concat('ghp_', left(mixed, 36))",
        "concat('sk_live_', left(mixed, 24))",
        "concat('xoxb-', left(digits, 12), '-', left(mixed, 24))",
    ],
    "hash": [
        "left(hex, 32)",
        "left(hex, 40)",
        "left(hex, width)",
        "upper(left(hex, width))",
        "concat_ws('-', left(hex, 8), substr(hex, 9, 4), substr(hex, 13, 4), substr(hex, 17, 4), right(hex, 12))",
    ],
    "password": [
        "concat(initcap(w1), left(digits, 2), left(mixed, 4), '!')",
        "left(mixed, 8 + width % 8)",
        "left(mixed, 4 + width % 4)",
        "concat(w1, left(digits, 1 + width % 3))",
        "concat(left(mixed, 1 + width % 6), substr('&;@# ', 1 + width % 5, 1), right(mixed, 3 + width % 7))",
        "concat('Bearer ', left(mixed, width))",
        "concat_ws(' ', w1, w2, left(mixed, width), w3)",
    ],
    "plain": [
        "concat(w1, w2, w3, w4)",
        "initcap(concat(w1, w2, w3, w4))",
        "upper(concat(w1, w2, w3, w4))",
        "reverse(concat(w1, w2, w3, w4))",
        "concat(w1, w2)",
        "w1",
        "concat(w1, substr('.,', 1 + width % 2, 1))",
        "concat_ws(' ', initcap(w1), w2, w3)",
        "elt(1 + width % 8, 'None', 'null', 'true', 'False', 'str', '***', '...', left(digits, 1))",
        "concat(w1, initcap(w2), initcap(w3), initcap(w4))",
        "concat_ws('_', w1, w2, w3, w4)",
        "concat_ws('-', w1, w2, w3, left(digits, 4))",
        "concat_ws('/', '', w1, w2, left(digits, 2), w3)",
        "concat(w1, '.', w2, '(', w3, ')')",
        "left(digits, 16 + width % 8)",
        "repeat(left(mixed, 1), width)",
        "concat('your_', w1, '_key_here')",
        "concat('$', '{', upper(w1), '_TOKEN}')",
    ],
}
# Text that can precede a value, by context category.
CONTEXT_PREFIXES = {
    "credential": [
        f"{word}{sep}"
        for word in CREDENTIAL_WORDS.split()
        for sep in (' = "', "=", ": ", '": "', " ")
    ],
    "harmless": [
        f"{word}{sep}"
        for word in NON_SECRET_WORDS.split()
        for sep in (" ", ": ", ' = "')
    ],
    "setting": ['value = "', "name=", "upstream: "],
    "prose": ["", '"'],
}
PATHS = {
    "ordinary": ["", "src/main.py", "forum", "news"],
    "sample": ["tests/test_login.py", "docs/setup.md"],
    "checksum": ["package-lock.json", "go.sum"],
    "settings": [".env", "config/production.ini"],
}
IS_SECRET = """CASE
    WHEN shape = 'plain' OR lead = 'harmless' THEN false
    WHEN shape = 'password' THEN lead = 'credential' AND place != 'sample'
    WHEN lead = 'credential' THEN true
    WHEN shape = 'key' THEN place != 'checksum' AND NOT remarked
    ELSE lead = 'setting' AND place = 'settings'
END"""


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    count: int = NUM_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` labelled findings in the schema that `train_secret_model` expects."""

    def row_hash(salt: str) -> Column:
        return F.xxhash64("id", F.lit(f"{salt}/{seed}"))

    def choose(options: Column, salt: str) -> Column:
        return options[F.pmod(row_hash(salt), F.size(options)).cast("int")]

    def choose_by_category(column: str, options: dict[str, Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col(column) == name, choose(values, name))
                for name, values in options.items()
            )
        )

    def string_array(options: Sequence[str]) -> Column:
        return F.split(F.lit("\t".join(options)), "\t")

    words = string_array([*dictionary, *FALLBACK_WORDS])
    digest = F.sha2(row_hash("value").cast("string"), 512)
    inputs_df = spark.range(count).withColumns(
        {
            "hex": digest,
            "mixed": F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z0-9]", ""),
            "digits": F.translate(digest, "abcdef", "135792"),
            "width": F.pmod(row_hash("width"), 45).cast("int") + 20,
            **{f"w{i}": choose(words, f"word {i}") for i in range(7)},
            "shape": choose(string_array([*VALUE_TEMPLATES, "plain"]), "shape"),
            "lead": choose(
                string_array([*CONTEXT_PREFIXES, "credential", "prose"]), "lead"
            ),
            "place": choose(string_array([*PATHS, *["ordinary"] * 3]), "place"),
            "remarked": F.pmod(row_hash("remark"), 12) == 0,
        }
    )
    prefix = choose_by_category(
        "lead",
        {name: string_array(prefixes) for name, prefixes in CONTEXT_PREFIXES.items()},
    )
    return inputs_df.select(
        choose_by_category(
            "shape",
            {name: F.array(*map(F.expr, sql)) for name, sql in VALUE_TEMPLATES.items()},
        ).alias("value"),
        F.concat_ws(" ", "w0", prefix).alias("before"),
        F.expr("concat_ws(' ', '', IF(remarked, '(example)', w5), w6) AS after"),
        choose_by_category(
            "place", {name: string_array(paths) for name, paths in PATHS.items()}
        ).alias("path"),
        F.expr(IS_SECRET).alias("secret"),
    )


def train_default_model(docs: DataFrame) -> SecretModel:
    """Train a model on synthetic findings generated from the corpus dictionary."""
    dictionary = get_frequent_words(docs)
    return train_secret_model(
        materialize(generate_synthetic_findings(docs.sparkSession, dictionary)),
        dictionary,
    )
