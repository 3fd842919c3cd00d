"""Plain-Python statements of the text rules, used as oracles by the tests.

They follow the written rules directly, one text or word at a time, with no
Spark involved, so a disagreement points at the Spark plan.
"""

from __future__ import annotations

import re

BOUNDARY = re.compile(r"(?<=[.?])(?<![A-Za-z0-9_]\.[A-Za-z0-9_].)(?<![A-Z][a-z]\.)[ \t\n\x0b\f\r]")


def sentence_pieces(text: str) -> list[str]:
    return BOUNDARY.split(text)


def sentence_count(text: str) -> int:
    return len(BOUNDARY.findall(text)) + 1


def words(text: str) -> list[str]:
    return text.split(" ")


def strip_ws(s: str) -> str:
    return re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s)


def parse_patterns(lines) -> dict[tuple[str, int], int]:
    table: dict[tuple[str, int], int] = {}
    for raw in lines:
        if raw is None:
            continue
        line = strip_ws(raw)
        if not line or line.startswith("%"):
            continue
        letters = re.sub(r"[0-9]", "", line)
        seen = 0
        for ch in line:
            if ch.isdigit() and ch in "0123456789":
                if ch != "0":
                    key = (letters, seen)
                    table[key] = max(table.get(key, 0), int(ch))
            else:
                seen += 1
    return table


def parse_exceptions(entries) -> dict[str, str]:
    best: dict[str, str] = {}
    for raw in entries:
        if raw is None:
            continue
        e = strip_ws(raw).lower()
        if not e:
            continue
        w = e.replace("-", "")
        if w not in best or e > best[w]:
            best[w] = e
    return best


class Liang:
    def __init__(self, pattern_lines, exception_entries, min_len=5, left_min=2, right_min=2):
        self.table = parse_patterns(pattern_lines)
        self.by_letters: dict[str, list[tuple[int, int]]] = {}
        for (letters, pos), level in self.table.items():
            self.by_letters.setdefault(letters, []).append((pos, level))
        self.longest = max((len(k) for k in self.by_letters), default=0)
        self.exceptions = parse_exceptions(exception_entries)
        self.min_len, self.left_min, self.right_min = min_len, left_min, right_min

    def breaks(self, token: str) -> list[int]:
        w = token.lower()
        n = len(w)
        if n < self.min_len:
            return []
        if w in self.exceptions:
            pieces = self.exceptions[w].split("-")
            out, acc = [], 0
            for p in pieces[:-1]:
                acc += len(p)
                out.append(acc)
            return out
        wrapped = "." + w + "."
        levels: dict[int, int] = {}
        for i in range(1, len(wrapped) + 1):
            for ln in range(1, self.longest + 1):
                s = wrapped[i - 1 : i - 1 + ln]
                if len(s) < ln:
                    break
                for pos, level in self.by_letters.get(s, ()):
                    k = i + pos - 2
                    levels[k] = max(levels.get(k, 0), level)
        return sorted(
            k for k, lv in levels.items() if lv % 2 == 1 and self.left_min <= k <= n - self.right_min
        )

    def syllables(self, token: str) -> int:
        return len(self.breaks(token)) + 1


def scores(w: int, s: int, y: int, asl_weight: float = 1.0) -> tuple[float, float]:
    grade = 0.39 * w / s + 11.8 * y / w - 15.59
    ease = 206.835 - (w / s if asl_weight == 1.0 else asl_weight * w / s) - 84.6 * y / w
    return grade, ease
