"""Column layout of the contract feed: raw columns, clean columns and their roles."""

from __future__ import annotations

from dataclasses import dataclass

# The 19 text columns the contract feed delivers, in feed order.
RAW_COLUMNS = (
    "contract_no",
    "contract_title",
    "term_start_date",
    "term_end_date",
    "contract_type",
    "purchasing_authority",
    "department_code",
    "department",
    "prime_contractor",
    "project_team_supplier",
    "project_team_lbe_status",
    "project_team_constituent",
    "scope_of_work",
    "agreed_amt",
    "consumed_amt",
    "pmt_amt",
    "remaining_amt",
    "non_profit",
    "sole_source_flg",
)

# Raw name -> clean name for the eight columns cleaning renames.
RENAMES = {
    "contract_no": "contract_number",
    "consumed_amt": "purchase_orders_outstanding",
    "agreed_amt": "contract_awarded_amount",
    "pmt_amt": "payments_made",
    "remaining_amt": "remaining_contract_award_amount",
    "project_team_constituent": "supplier_type",
    "project_team_supplier": "supplier_name",
    "prime_contractor": "supplier_name_prime_contractor",
}

KEY = "contract_number"
TARGET = "is_non_profit"

AWARDED = "contract_awarded_amount"
OUTSTANDING = "purchase_orders_outstanding"
PAID = "payments_made"
REMAINING = "remaining_contract_award_amount"
AMOUNTS = (AWARDED, OUTSTANDING, PAID, REMAINING)

DATE_PARTS = ("start_day", "start_month", "start_year", "end_day", "end_month", "end_year")
FLAGS = ("is_sole_source", "is_non_profit", "has_outstanding_orders")

# Clean table: the raw columns renamed in place, then the derived columns.
CLEAN_COLUMNS = tuple(RENAMES.get(c, c) for c in RAW_COLUMNS) + (
    "start_date",
    "end_date",
) + DATE_PARTS + FLAGS

CLEAN_TEXT_COLUMNS = tuple(RENAMES.get(c, c) for c in RAW_COLUMNS if RENAMES.get(c, c) not in AMOUNTS)

# The 13 numeric columns profiled by the correlation matrix.
NUMERIC_COLUMNS = AMOUNTS + DATE_PARTS + FLAGS

# Dedup order: the prime contractor's row sorts first among a contract's team rows.
DEDUP_ORDER = ("supplier_type",) + tuple(
    c for c in (RENAMES.get(r, r) for r in RAW_COLUMNS) if c not in (KEY, "supplier_type")
)


@dataclass(frozen=True)
class ColumnRoles:
    """Monitoring roles of the clean contract columns."""

    key: str = KEY
    target: str = TARGET
    prediction: str = "prediction"
    numerical: tuple[str, ...] = AMOUNTS
    categorical: tuple[str, ...] = ("project_team_lbe_status", "is_non_profit", "is_sole_source", "has_outstanding_orders")
    text: tuple[str, ...] = (
        "contract_title",
        "contract_type",
        "supplier_name",
        "supplier_name_prime_contractor",
        "department",
        "purchasing_authority",
        "scope_of_work",
    )
    datetime: tuple[str, ...] = ("start_date", "end_date", "term_start_date", "term_end_date")
    # Model inputs: the amounts and the categoricals without the target.
    model_categorical: tuple[str, ...] = ("project_team_lbe_status", "has_outstanding_orders", "is_sole_source")


ROLES = ColumnRoles()
