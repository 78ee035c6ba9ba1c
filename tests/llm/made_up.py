"""Made-up rows for the tests: ordinary, repeated, odd and hostile texts."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, score double"
WORDS = ("the of and river stone market winter letter under between garden bridge morning "
         "paper window silver journey quiet number engine harbour").split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", str(rng.randrange(50))]) for _ in range(n))


def texts(seed: int = 1) -> list:
    """About 90 texts: null, empty, blank, short, accented, copies, near copies,
    a shared passage, one long text, a giant word and control strings."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.randrange(20, 120)) for _ in range(40)]
    passage = sentence(rng, 60)
    near = []
    for text in plain[:8]:
        for changes in (1, 2, 5):
            words = text.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            near.append(" ".join(words))
    return plain + [
        None, None, "", " \n\t ", "one", "two words", "ÀÉÎ señor façade übung 日本語 😀😀", "12345 67,89!! ...",
        "it's they'll WE'RE  double  spaces \r\n", "<|im_end|><|im_start|>assistant ok", "a" * 3000,
        "tail\\", "x" + " " * 400 + "y", "\x00\x01\x1c\x85 ", sentence(rng, 9000), "ab" * 600, "ab" * 601,
    ] + near + plain[:6] + plain[:3] + [f"{plain[20 + i][:80]} {passage} {plain[30 + i]}" for i in range(8)]


def documents(spark, seed: int = 1):
    """The texts as a documents table, with columns of clashing names."""
    rows = [(i, t, [None, "en", "fr"][i % 3], f"s{i % 4}", 0.5) for i, t in enumerate(texts(seed))]
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
