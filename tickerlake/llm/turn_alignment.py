"""The cheapest edits that turn a conversation's turns into a well-formed one.

A well-formed conversation is empty or alternates between user and assistant,
user first and assistant last, optionally after one system turn. So each feasible
length has one target string of roles, and all targets are prefixes of two
strings: `uaua...` and `suaua...`. The turns are aligned with both by the
Wagner-Fischer table, whose columns are the target lengths. Only a band around the
diagonal is filled (Ukkonen): a cell outside it would cost more than the best
alignment known so far. Alignments of equal cost are compared by their audits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
# More than any alignment costs.
NEVER = 1 << 40
# A turn's code: the initial of its role (x: none of the three), in upper case if its text is truncated,
# or MUST_GO if it has to be deleted.
MUST_GO = "d"


@dataclass
class Table:
    """Least costs of aligning the turns from row i on with the rest of a target, after its first j roles.

    The costs of deleting turns that must go are left out. A row holds the columns
    from `starts[i]` on. Every `stride`-th row is stored, and the ones between are
    computed again when they are read, so memory grows with the root of the length.
    """

    codes: str
    system: bool
    limit: int

    def __post_init__(self) -> None:
        stays = [code != MUST_GO for code in self.codes]
        below, above = self.limit // DELETE, self.limit // INSERT
        self.starts = np.concatenate(([0], np.cumsum(stays, dtype=int))) - below
        self.width = below + above + 1
        self.stride = math.isqrt(len(stays)) + 1
        columns = self.starts[-1] + np.arange(self.width)
        row = self._insert(np.where([self.may_end(j) for j in columns.tolist()], 0, NEVER), len(stays))
        self.stored = {len(stays): row}
        for i in range(len(stays) - 1, -1, -1):
            row = self._before(i, row)
            if i % self.stride == 0:
                self.stored[i] = row
        self.block, self.block_start = [row], 0

    def may_end(self, column: int) -> bool:
        """Whether a target may stop after this many roles."""
        return column > 1 and column % 2 == 1 if self.system else column >= 0 and column % 2 == 0

    def role(self, column: int) -> str:
        """The target's role in a column."""
        return "s" if self.system and column == 0 else "ua"[(column - self.system) % 2]

    def change(self, code: str, column: int) -> int:
        """Cost of using a turn as the target's role in a column."""
        kept = TRUNCATED if code.isupper() else 0
        wanted = self.role(column)
        return kept if code.lower() == wanted else NEVER if wanted == "s" else kept + REROLE

    def _insert(self, row: np.ndarray, i: int) -> np.ndarray:
        """Allow insertions: from each column on to any later one."""
        steps = INSERT * np.arange(self.width)
        result = np.minimum.accumulate((row + steps)[::-1])[::-1] - steps
        first = -self.starts[i]
        if self.system and 0 <= first < self.width:
            result[first] = row[first]
        result[: max(0, first)] = NEVER
        return np.minimum(result, NEVER)

    def _before(self, i: int, after: np.ndarray) -> np.ndarray:
        """Row i from row i + 1."""
        code = self.codes[i]
        if code == MUST_GO:
            return self._insert(after, i)
        start = int(self.starts[i])
        # Beyond the first column, the costs repeat with the target's two roles.
        beyond = start + 2 * self.width
        changes = np.empty(self.width, np.int64)
        changes[0::2], changes[1::2] = self.change(code, beyond), self.change(code, beyond + 1)
        if self.system and 0 <= -start < self.width:
            changes[-start] = self.change(code, 0)
        row = after + changes
        row[1:] = np.minimum(row[1:], after[:-1] + DELETE)
        return self._insert(row, i)

    def cost(self, i: int, column: int) -> int:
        """A cell of row i, read in rising order of i."""
        while i >= self.block_start + len(self.block):
            start = (self.block_start + len(self.block)) // self.stride * self.stride
            end = min(start + self.stride, len(self.codes))
            rows = [self.stored[end]]
            for k in range(end - 1, start - 1, -1):
                rows.append(self._before(k, rows[-1]))
            # The last row before the block is still needed beside its first.
            self.block, self.block_start = [self.block[-1], *rows[::-1]], start - 1
            if start == 0:
                self.block, self.block_start = self.block[1:], 0
        place = column - int(self.starts[i])
        return int(self.block[i - self.block_start][place]) if 0 <= place < self.width else NEVER

    def audit(self) -> str:
        """Initials of the cheapest edits in order; of several such audits, the least in ASCII order."""
        edits, i, column, left = [], 0, 0, self.cost(0, 0)
        while i < len(self.codes) or left:
            code = self.codes[i] if i < len(self.codes) else None
            gone = 0 if code == MUST_GO else DELETE
            if code and self.cost(i + 1, column) + gone == left:
                edit, i, left = "D", i + 1, left - gone
            elif self.role(column) != "s" and self.cost(i, column + 1) + INSERT == left:
                edit, column, left = "I", column + 1, left - INSERT
            else:
                edit = "K" if code.lower() == self.role(column) else "R"
                i, column, left = i + 1, column + 1, left - self.change(code, column)
            edits.append(edit)
        return "".join(edits)


def align(codes: str) -> tuple[int, str, bool]:
    """Cost and audit of the cheapest repair, and whether the result begins with a system turn."""
    limit = 2 * DELETE
    while True:
        tables = [Table(codes, system, limit) for system in (False, True) if not system or "s" in codes.lower()]
        best = min(table.cost(0, 0) for table in tables)
        if best <= limit:
            break
        limit = min(best, 2 * limit)
    audit, system = min((table.audit(), table.system) for table in tables if table.cost(0, 0) == best)
    return best + DELETE * codes.count(MUST_GO), audit, system


def steps(codes: str, audit: str, system: bool) -> list[str]:
    """What becomes of each turn: K (kept), U or A (new role) or nothing, and u or a for every turn inserted beside it."""
    result, i, column = [""] * len(codes), 0, 0
    for edit in audit:
        role = "s" if system and column == 0 else "ua"[(column - system) % 2]
        if edit != "D":
            # Turns inserted after the last one go to its entry.
            result[min(i, len(codes) - 1)] += {"I": role, "K": "K", "R": role.upper()}[edit]
            column += 1
        i += edit != "I"
    return result
