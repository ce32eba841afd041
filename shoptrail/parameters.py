"""Batch job parameters and parsing of the JSON documents that analysts use to set them."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

# Keys of the parameter document. The end date's key is spelled this way in all stored documents.
START_KEY = "startDate"
END_KEY = "endData"
FLOW_KEY = "targetPageFlow"

# Page ids in the funnel from the home page to checkout.
CHECKOUT_FLOW = (1, 2, 3, 4, 5, 6, 7)

# Page ids in visit order. None represents an entry that is not a valid page id.
PageFlow = Sequence[int | None]


@dataclass(frozen=True)
class DateRange:
    """Inclusive bounds on the ``date`` column, compared as strings. Blank means unbounded."""

    start: str | None = None
    end: str | None = None

    def __post_init__(self) -> None:
        for name in ("start", "end"):
            bound = getattr(self, name)
            if bound is not None and all(character <= " " for character in bound):
                object.__setattr__(self, name, None)


ALL_DATES = DateRange()


@dataclass(frozen=True)
class JobParameters:
    """The input date range and target page flow for a job."""

    dates: DateRange = ALL_DATES
    flow: PageFlow = CHECKOUT_FLOW

    @classmethod
    def from_json(cls, document: str) -> "JobParameters":
        """Parse a JSON parameter document, using defaults for missing or non-string values."""
        values = json.loads(document)
        if not isinstance(values, dict):
            raise ValueError(f"job parameters must be a JSON object, not {document!r}")
        string_values = {
            key: value for key, value in values.items() if isinstance(value, str)
        }
        dates = DateRange(string_values.get(START_KEY), string_values.get(END_KEY))
        return cls(
            dates,
            (
                parse_flow(string_values[FLOW_KEY])
                if FLOW_KEY in string_values
                else CHECKOUT_FLOW
            ),
        )


DEFAULT_PARAMETERS = JobParameters()


def parse_flow(text: str) -> PageFlow:
    """Parse comma-separated page ids. Entries that are not canonical decimal ids become None."""
    is_id = re.compile(r"0|-?[1-9][0-9]{0,17}").fullmatch
    return tuple(int(item) if is_id(item) else None for item in text.split(","))


def flow_hops(flow: PageFlow) -> list[tuple[int, int]]:
    """Return the distinct pairs of consecutive pages in a flow."""
    return sorted({hop for hop in zip(flow, flow[1:]) if None not in hop})
