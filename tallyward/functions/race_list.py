"""Extract the race list from a saved HTML results page."""

from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

RACE_LIST_ID = "race"
BLANK_RACE_KEY = "0"

# HTML void elements, and the start tags that implicitly close an open <option>.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OPTION_CLOSING_TAGS = frozenset("hr input optgroup option select textarea".split())


class _RaceListParser(HTMLParser):
    """HTML parser that collects the value and text of every <option> in the race list."""

    def __init__(self) -> None:
        super().__init__()
        self.options: dict[str, list[str]] = {}
        self._text: list[str] | None = None
        # Stack of open elements as (tag, inside race list) pairs, and the stack indices of each tag.
        self._open: list[tuple[str, bool]] = [("", False)]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(reversed(attrs))
        if tag in _OPTION_CLOSING_TAGS:
            self._text = None
        if tag in ("input", "select"):
            self.handle_endtag("select")
        if tag == "option":
            if self._in_list:
                self._text = self.options[
                    (attributes.get("value") or "").strip() or BLANK_RACE_KEY
                ] = []
        elif tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(
                (tag, self._in_list or attributes.get("id") == RACE_LIST_ID)
            )

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        tag_depths = self._depths[tag]
        select_depths = self._depths["select"]
        if tag == "option":
            self._text = None
        # An end tag inside a <select> cannot close an element outside it.
        elif tag_depths and not (select_depths and select_depths[-1] > tag_depths[-1]):
            for _ in range(len(self._open) - tag_depths[-1]):
                self._depths[self._open.pop()[0]].pop()
            if tag in _OPTION_CLOSING_TAGS or not self._in_list:
                self._text = None

    def handle_data(self, data: str) -> None:
        if self._text is not None:
            self._text.append(data)

    @property
    def _in_list(self) -> bool:
        return self._open[-1][1]


def _parse_races(page: str | None) -> list[tuple[str, str]]:
    parser = _RaceListParser()
    parser.feed((page or "").replace("\r\n", "\n").replace("\r", "\n"))
    parser.close()
    return [
        (key, "".join(text).partition("\n")[0].strip())
        for key, text in parser.options.items()
    ]


def extract_race_options(html: Column | str) -> Column:
    """Map each race key to the first line of its option text, keeping the last value for duplicate keys.

    Pages are parsed as in a browser: tags are case-insensitive, end tags are optional, entities are decoded
    and comments are ignored. Spark's XML functions reject such HTML, so this uses a Python UDF.
    """

    @arrow_udf("map<string, string>")
    def race_options(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_races(page.as_py()) for page in pages],
            pa.map_(pa.string(), pa.string()),
        )

    return race_options(html)
