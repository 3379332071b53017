"""Pure-Python reference implementation of line-based licence normalization and matching."""

import regex

from tablesmith.llm.licences import SPELLING_VARIANTS

COPYRIGHT_PATTERN = r"copyright:? *(\(c\)|©|[\[<{]|\d{4})|©|c\) *(copyright *)?\d{4}"
HOLDER_DELIMITERS = {
    "neither the name of": "nor the names",
    "is provided by": "as is",
    "no event shall": "be liable",
}


def normalize_lines(text: str | None) -> list[str]:
    lines, after_copyright = [], False
    for line in regex.split(r"\r\n?|\n", (text or "").lower()):
        line = regex.sub(r"^[^\p{L}\p{N}©]+", "", line)
        is_copyright = bool(regex.match(COPYRIGHT_PATTERN, line))
        words = regex.findall(
            r"[\p{L}\p{N}]+|&",
            regex.sub(r"^(\d\d?|[a-z]|[ivx]{2,4})[.)](?=\s+\p{L})", "", line),
        )
        if not is_copyright and not (
            after_copyright and words == ["all", "rights", "reserved"]
        ):
            lines.append(" ".join(SPELLING_VARIANTS.get(word, word) for word in words))
        after_copyright = is_copyright
    normalized = "\n".join(lines)
    for prefix, suffix in HOLDER_DELIMITERS.items():
        normalized = regex.sub(
            rf"(?s)(?<={prefix} ).{{1,200}}?(?= {suffix})".replace(" ", r"\s+"),
            "",
            normalized,
        )
    return [line.replace(" ", "") for line in normalized.split("\n") if line.strip()]


def find_licences(text: str | None, licences_by_text: dict[str, set[str]]) -> list[str]:
    """Match every contiguous span of lines against the licence texts, excluding nested matches."""
    lines = normalize_lines(text)
    max_length = max(map(len, licences_by_text))
    matches = {}
    for start in range(len(lines)):
        for end in range(start + 1, len(lines) + 1):
            if len(candidate := "".join(lines[start:end])) > max_length:
                break
            if candidate in licences_by_text:
                matches[start, end] = licences_by_text[candidate]
    outermost = [
        span
        for span in matches
        if sum(start <= span[0] and span[1] <= end for start, end in matches) == 1
    ]
    return sorted({licence for span in outermost for licence in matches[span]})
