"""Format conversations for training, with a loss flag for every piece of text.

A declarative template says what stands around each role's text and whether the
text is trained on. A finite-state machine over the roles checks turn order.
Control strings inside texts are escaped with a backslash, so that only the
template's own marks turns, and the output can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Part:
    """What a role's text stands between, and whether it counts for the loss.

    A closing mark must begin with white space, so that no backslash at the end
    of a text can seem to escape it.
    """

    opening: str
    closing: str
    loss: bool = False


TEMPLATE = {
    "system": Part("<<SYS>> ", " <</SYS>>\n"),
    "user": Part("[INST] ", " [/INST]\n"),
    "assistant": Part("<s> ", " </s>\n", loss=True),
}
# Any other role is named in the output.
OTHER = Part("[ROLE] ", " [/ROLE]\n")
NAMED = " [TEXT] "

CONTROL = r"(?:<<SYS>>|<</SYS>>|\[/?INST\]|</?s>|\[/?ROLE\]|\[TEXT\])"

# Which role may follow which; "" stands for the beginning.
TURNS = {
    "": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}


def escape(text: Column) -> Column:
    """Put one more backslash before each control string."""
    return F.regexp_replace(text, rf"(\\*{CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{CONTROL})", "$1")


def _in_order(roles: Column) -> Column:
    """Whether the machine accepts the roles: each state is the last role, or NULL after a wrong turn."""
    moves = F.array(*[F.lit(f"{state}>{role}") for state, follow in TURNS.items() for role in follow])
    step = lambda state, role: F.when(F.array_contains(moves, F.concat(state, F.lit(">"), role)), role)
    return F.aggregate(roles, F.lit(""), step).isNotNull()


def format_conversations(turns: DataFrame, template: dict[str, Part] = TEMPLATE) -> DataFrame:
    """One row a conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` is an array of (``text``, ``loss``) that joined give
    ``formatted``; ``in_order`` is the machine's verdict. Turns are sorted by
    ``turn``, NULL first, then role and text; repeated turns all stay. NULL
    roles and texts are empty. Conversations out of order are formatted too.
    """

    def segments(turn: Column) -> Column:
        text, role = escape(turn["text"]), turn["role"]
        around = lambda part, opening: F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(text.alias("text"), F.lit(part.loss).alias("loss")),
            F.struct(F.lit(part.closing).alias("text"), F.lit(False).alias("loss")),
        )
        out = around(OTHER, F.concat(F.lit(OTHER.opening), escape(role), F.lit(NAMED)))
        for name, part in template.items():
            out = F.when(role == name, around(part, F.lit(part.opening))).otherwise(out)
        return out

    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", *filled))).alias("turns"))
        .select(
            "conv_id",
            _in_order(F.col("turns.role")).alias("in_order"),
            F.flatten(F.transform("turns", segments)).alias("segments"),
        )
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
    )


def read_turns(formatted: Column, template: dict[str, Part] = TEMPLATE) -> Column:
    """The (``role``, ``text``) turns of a formatted conversation."""
    quote = lambda text: "".join(rf"\{c}" if c in r"[]<>/\.*+?()|{}^$" else c for c in text)
    parts = [*template.values(), OTHER]
    one = "|".join(rf"{quote(p.opening)}.*?(?<=\s){quote(p.closing.lstrip())}" for p in parts)

    def turn(found: Column) -> Column:
        inner = lambda text, opening, closing: F.substring(
            text, F.lit(len(opening) + 1), F.length(text) - len(opening) - len(closing)
        )
        body = inner(found, OTHER.opening, OTHER.closing)
        name = F.regexp_extract(body, rf"(?s)^(.*?){quote(NAMED)}", 1)
        text = F.substring(body, F.length(name) + len(NAMED) + 1, F.length(body))
        out = F.struct(unescape(name).alias("role"), unescape(text).alias("text"))
        for role, part in template.items():
            known = F.struct(F.lit(role).alias("role"), unescape(inner(found, part.opening, part.closing)).alias("text"))
            out = F.when(found.startswith(part.opening), known).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){one}"), F.lit(0)), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read them back: counts and hashes that tell whether anything was lost.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` and
    ``loss_chars`` the unescaped text that counts for the loss.
    """
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return read.withColumn("trained", trained).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
