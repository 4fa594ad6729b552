"""Run parameters and the fixed constants of the credit-register rules.

Everything a monthly run can vary is a field of :class:`RunConfig`; the
constants below are the rule values of the register itself.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Account statuses that block a card account (either status field).
BLOCKED_STATUSES = ["B", "H", "I", "J", "L", "M", "Q", "S", "U", "Y", "X"]
# More days overdue than this blocks the account.
MAX_DAYS_OVERDUE = 5
# Card-credit modality: the modality blocked accounts are removed from.
CARD_MODALITY = "1904"

# Fixed-width account file: (1-based start, length) of each field.
ACCOUNT_LAYOUT = {
    "org": (1, 3),
    "account": (7, 19),
    "status": (83, 1),
    "status2": (84, 1),
    "days_overdue": (171, 5),
    "runoff_ind": (592, 1),
}
ACCOUNT_MIN_LENGTH = 175
# Organisation codes of header and trailer lines.
ACCOUNT_CONTROL_ORGS = ["000", "999"]

# Renegotiation dump filter: card organisation, minimum renegotiation
# indicator (exclusive) and the look-back window in days (exclusive).
RENEG_ORG = 212
RENEG_MIN_INDICATOR = 1
RENEG_WINDOW_DAYS = 65
# Prefix of an operation id rebuilt for a renegotiated operation.
RENEG_ID_PREFIX = "0951641902991"

# Primary portfolio stamping: default institution root and postal code.
DEFAULT_CNPJ8 = "09516419"
PRIMARY_CEP = "05317020"

# Write-off rewrite: exit type that triggers it, the quantity, the new type.
WRITEOFF_TYPE = "0316"
WRITEOFF_QTD = "2"
WRITEOFF_NEW_TYPE = "0301"
# Special feature: the code dropped on exits and the code forced by a write-off bucket.
SPECIAL_FEATURE_EXIT_CODE = "19"
SPECIAL_FEATURE_WRITEOFF = "19;11"
EXIT_TYPE_PREFIX = "03"

# Minimum-exposure rule threshold for a client block.
MIN_EXPOSURE = "200"

DEFAULT_AS_OF = _dt.date(2026, 6, 15)

PORTFOLIO_PRIMARY = "primary"
PORTFOLIO_RUNOFF = "runoff"


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one monthly run."""

    as_of: _dt.date = DEFAULT_AS_OF
    cnpj8: str = DEFAULT_CNPJ8
    nome: str = ""
    email: str = ""
    tel: str = ""
    # Optional rule of the corrected renegotiation layout (off by default).
    renegotiated_inf: bool = False
    suppress_inf_cd: bool = False
    # Lines table of the filings, and whether they have the wider layout: then facts and
    # documents keep every stage and loss of an operation.
    filings: str = "filing_lines"
    wide_layout: bool = False
    # Only filings whose root names this month (DtBase, such as 2026-04); all if empty.
    base_month: str = ""
    # Lines per scan block of the filing reader; None sizes it from the data.
    lines_per_block: int | None = None
    extra: dict = field(default_factory=dict)

    @property
    def cnpj8_clean(self) -> str:
        return (self.cnpj8.strip() or DEFAULT_CNPJ8)[:8]
