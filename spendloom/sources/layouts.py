"""Statement layouts, declared as data: header, columns, hash identity and how to read the values.

A layout is recognised when every signature name occurs in the header row;
layouts are tried in the order below, most specific first.  Raw tables keep
every declared column as text plus load metadata.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    name: str
    signature: tuple[str, ...]
    columns: tuple[str, ...]  # declared raw columns (snake-cased header names)
    date_column: str  # part of the hash identity, with description and amount
    table: str
    institution: str
    account_type: str  # of an account known from such exports only
    description_column: str = "description"
    amount_column: str = "amount"
    money_out_positive: bool = False
    padded_description: bool = False  # merchant, two or more blanks, then the place
    type_column: str | None = None
    label_column: str | None = None  # the bank's own category


LAYOUTS = (
    Layout(
        "chase_checking",
        ("Details", "Posting Date", "Description", "Amount"),
        ("details", "posting_date", "description", "amount", "type", "balance", "check_or_slip"),
        "posting_date",
        "raw_checking", "chase", "checking", type_column="type",
    ),
    Layout(
        "chase_card",
        ("Transaction Date", "Post Date", "Description", "Amount"),
        ("transaction_date", "post_date", "description", "category", "type", "amount", "memo"),
        "transaction_date",
        "raw_card", "chase", "credit", type_column="type", label_column="category",
    ),
    Layout(
        "amex",
        ("Date", "Description", "Amount"),
        (
            "date", "description", "card_member", "account", "amount", "extended_details",
            "appears_on_your_statement_as", "address", "city_state", "zip_code", "country",
            "reference", "category",
        ),
        "date",
        "raw_amex", "amex", "credit", money_out_positive=True, padded_description=True, label_column="category",
    ),
)

# A plain export with three columns, as further banks give it; not among the layouts unless added.
OTHER_BANK = Layout(
    "other", ("When", "What", "How Much"), ("when", "what", "how_much"), "when", "raw_other", "other", "checking",
    description_column="what", amount_column="how_much",
)

BY_NAME = {layout.name: layout for layout in LAYOUTS}
BY_TABLE = {layout.table: layout for layout in LAYOUTS}

METADATA_COLUMNS = ("occurrence_n", "source_file", "source_line", "extracted_at")


def raw_schema(layout: Layout) -> str:
    """DDL of a raw table: hash, account, declared text columns, load metadata."""
    cols = ["txn_hash string", "account_key string"]
    cols += [f"{c} string" for c in layout.columns]
    cols += ["occurrence_n bigint", "source_file string", "source_line bigint", "extracted_at timestamp"]
    return ", ".join(cols)


def raw_columns(layout: Layout) -> list[str]:
    return ["txn_hash", "account_key", *layout.columns, *METADATA_COLUMNS]
