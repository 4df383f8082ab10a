r"""Chat formatting: conversations as training text with a loss flag for every segment.

A declarative template says how each role's turns are marked, which roles are
learned from, and which role may follow which. The last turn's role is the
state of a finite-state machine: a turn whose role has no transition from that
state is marked as illegal, and the machine goes on from it. Every
conversation is formatted; `where("legal")` or a filter on whole conversations
is the caller's choice.

Inside roles and texts, a control string gets a backslash after its first
character, and one that has backslashes there already gets one more, so
`[INST]` becomes `[\INST]` and `[\INST]` becomes `[\\INST]`. Reading takes one
backslash away; other text is never changed.
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F

from cargolens.llm.turns import digest_runs, plain_turns, turn_order


@dataclass(frozen=True)
class Marks:
    """What stands before and after a turn's text, and whether the text is learned."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, and the roles that may follow a role ("" is the start).

    A role without marks of its own is written between `role` and `role_end`,
    before its text. Control strings start with `[` or `<` and hold neither
    elsewhere. At most one role may do without a mark before its text.
    """

    start: str
    marks: dict[str, Marks]
    follows: dict[str, tuple[str, ...]]
    last: tuple[str, ...] = ("assistant",)
    role: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    other: Marks = field(default_factory=lambda: Marks("", "[/TURN]"))

    def controls(self) -> list[str]:
        marks = [*self.marks.values(), self.other]
        found = {self.start, self.role, self.role_end, *(m.before for m in marks), *(m.after for m in marks)}
        return sorted({c.strip() for c in found} - {""})

    def _pattern(self, backslashes: str) -> str:
        controls = self.controls()
        if any(c[0] not in "[<" or re.search(r"[\[<\\]", c[1:]) for c in controls):
            raise ValueError("a control string starts with [ or < and holds neither of them, nor a backslash, elsewhere")
        return rf"([\[<]){backslashes}(\\*(?:{'|'.join(re.escape(c[1:]) for c in controls)}))"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(""), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\"), "$1$2")


INSTRUCT = ChatTemplate(
    start="<s>",
    marks={"system": Marks("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
           "user": Marks("[INST] ", " [/INST]"),
           "assistant": Marks("", "</s>", loss=True)},
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def _first_that_holds(cases: list[tuple[Column, Column]], otherwise: Column) -> Column:
    for holds, value in reversed(cases):
        otherwise = F.when(holds, value).otherwise(otherwise)
    return otherwise


def format_conversations(conversations: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """One row per turn: conv_id, place (from 0), segments (text, loss) in order, legal, last.

    A conversation's text is that of its segments in order. `legal`: the
    machine has a transition for this turn and, if it is the last, may stop
    there. Rows stand by turn, NULL first, then role and text. A NULL role or
    text is empty, rows with a NULL conv_id form one conversation, repeated
    rows are turns of their own, and extra columns are ignored. The rows of a
    conversation lie together, in order, in one partition.
    """
    turns = plain_turns(conversations).repartition("conv_id").sortWithinPartitions(F.col("conv_id"), *turn_order())
    talk = Window.partitionBy("conv_id").orderBy(*turn_order())
    role, before = F.col("role"), F.coalesce(F.lag("role").over(talk), F.lit(""))
    placed = turns.select("conv_id", (F.row_number().over(talk) - 1).cast("bigint").alias("place"), "role", "text",
                          before.alias("state"), F.lead(F.lit(True), 1, False).over(talk).alias("more"))

    def of_role(value, other: Column) -> Column:
        """A value of the role's marks, or `other` for roles without."""
        return _first_that_holds([(role == name, value(marks)) for name, marks in template.marks.items()], other)
    named = F.concat(F.lit(template.role), template.escape(role), F.lit(template.role_end + template.other.before))
    opening = F.concat(F.when(F.col("place") == 0, F.lit(template.start)).otherwise(""),
                       of_role(lambda m: F.lit(m.before), named))
    segments = F.array(
        F.struct(opening.alias("text"), F.lit(False).alias("loss")),
        F.struct(template.escape(F.col("text")).alias("text"),
                 of_role(lambda m: F.lit(m.loss), F.lit(template.other.loss)).alias("loss")),
        F.struct(of_role(lambda m: F.lit(m.after), F.lit(template.other.after)).alias("text"), F.lit(False).alias("loss")))
    steps = F.lit(False)
    for state, roles in template.follows.items():
        first = F.col("place") == 0 if state == "" else (F.col("place") > 0) & (F.col("state") == state)
        steps = steps | (first & role.isin(*roles))
    return placed.select("conv_id", "place", segments.alias("segments"),
                         (steps & (F.col("more") | role.isin(*template.last))).alias("legal"),
                         (~F.col("more")).alias("last"))


def read_turns(formatted: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """conv_id, place, role and text, read from the formatted text; the learned text, and the formatted length.

    Only the text and the loss flags are used: what wrote the turns is not known here.
    """
    whole = F.array_join(F.transform("segments", lambda s: s.text), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: s.text), "")
    written = formatted.select("conv_id", "place", whole.alias("whole"), learned.alias("learned"))
    body = F.when(F.startswith("whole", F.lit(template.start)), F.substr("whole", F.lit(len(template.start) + 1))).otherwise(F.col("whole"))
    length = F.char_length("body")

    def inner(marks: Marks, before: Column) -> Column:
        """The text between `before` characters of marks and the closing one."""
        return F.substr("body", before + 1, length - before - len(marks.after))
    named = f"(?s)^{re.escape(template.role)}(.*?){re.escape(template.role_end + template.other.before)}"
    header = F.char_length(F.regexp_extract("body", named, 0))
    other = F.startswith("body", F.lit(template.role))
    roles, texts = [(other, template.unescape(F.regexp_extract("body", named, 1)))], [(other, inner(template.other, header))]
    # The role without a mark before its text is what remains.
    for name, marks in sorted(template.marks.items(), key=lambda item: item[1].before == ""):
        here = F.startswith("body", F.lit(marks.before))
        roles.append((here, F.lit(name)))
        texts.append((here, inner(marks, F.lit(len(marks.before)))))
    role, text = _first_that_holds(roles, F.lit(None)), _first_that_holds(texts, F.lit(None))
    return (written.select("conv_id", "place", body.alias("body"), "learned", F.char_length("whole").cast("bigint").alias("n_chars"))
            .select("conv_id", "place", role.alias("role"), template.unescape(text).alias("text"),
                    template.unescape(F.col("learned")).alias("learned"), "n_chars"))


def formatted_digests(conversations: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Format all conversations, read them back, and digest per conversation what was read.

    turns_sha256 covers role, line break, text, line break of every turn;
    loss_sha256 the learned texts alone.
    """
    read = read_turns(format_conversations(conversations, template), template)
    rows = read.select("conv_id", F.lit(1).cast("bigint").alias("n_turns"),
                       F.char_length("learned").cast("bigint").alias("loss_chars"), F.col("n_chars").alias("formatted_chars"),
                       F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turns_sha256"), F.col("learned").alias("loss_sha256"))
    return (digest_runs(rows, ["n_turns", "loss_chars", "formatted_chars"], ["turns_sha256", "loss_sha256"])
            .select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"))
