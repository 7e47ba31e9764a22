"""A small corpus of made-up texts with copies, near copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score double"


def texts(seed: int = 5) -> dict[int, str | None]:
    r = random.Random(seed)
    word = lambda: r.choice(["the", "a", "is", "of"]) if r.random() < 0.3 else "".join(r.choices("abcdeilmnorst", k=r.randint(3, 8)))
    base = [" ".join(word() for _ in range(r.choice([3, 8, 40, 200]))) for _ in range(60)]
    passage = " ".join(word() for _ in range(55))
    out = dict(enumerate(base))
    for k in range(60, 100):
        words = r.choice(base).split()
        for _ in range(r.choice([0, 1, 1, 3, 9])):
            words[r.randrange(len(words))] = word()
        out[k] = " ".join(words).upper() if k % 9 == 0 else "\n".join(words)
    for k in range(100, 110):
        out[k] = f"{base[k - 90]} {passage}\u00a0 {word()}"
    return out | {110: None, 111: "", 112: " \t\n", 113: "a " * 300, 114: "é\x1fü x" * 3000, 115: "the"}


def corpus(spark, held: dict[int, str | None] | None = None):
    """Rows whose further columns have names that operators use themselves."""
    held = texts() if held is None else held
    rows = [(k, t, None if k % 7 == 0 else "en", f"s{k % 3}", len(t or ""), "x", 0.5) for k, t in held.items()]
    return spark.createDataFrame(rows, SCHEMA)
