"""Schemas and cleaning rules for the lender's source tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from loanloom.functions.validity import AmountRules, is_negative, is_unknown_amount
from loanloom.operators import features
from loanloom.operators.frames import ColumnTypes, parse_column_types


@dataclass(frozen=True)
class TableSpec:
    """Schema and cleaning rules for a source table. Extra input columns are cleaned like the rest.

    Attributes:
        columns: The known source columns and their types.
        optional: Columns that are usually too sparse to keep and have no downstream dependencies.
        counts: Integer columns that arrive as floating-point values.
        amount_rules: Predicates that detect invalid values, keyed by monetary column.
        derivations: Transformations that add the `derived` columns, reading only `derived_from`.
    """

    name: str
    columns: ColumnTypes
    optional: tuple[str, ...] = ()
    counts: tuple[str, ...] = ()
    amount_rules: AmountRules = field(default_factory=dict)
    derivations: tuple[Callable[[DataFrame], DataFrame], ...] = ()
    derived: ColumnTypes = field(default_factory=dict)
    derived_from: tuple[str, ...] = ()

    @property
    def cleaned_columns(self) -> dict[str, str]:
        """The columns guaranteed to exist in the cleaned table, mapped to their types."""
        required = {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.optional
        }
        return {**required, **dict.fromkeys(self.counts, "int"), **self.derived}

    @property
    def text_columns(self) -> list[str]:
        return [name for name, dtype in self.columns.items() if dtype == "string"]


APPLICATION = TableSpec(
    "application",
    parse_column_types("""
        sk_id_curr bigint, target int, name_contract_type string, code_gender string,
        flag_own_car string, flag_own_realty string, cnt_children int, cnt_fam_members double,
        name_education_type string, name_family_status string, name_income_type string,
        occupation_type string, organization_type string, name_housing_type string,
        region_population_relative double, region_rating_client int,
        region_rating_client_w_city int, amt_income_total double, amt_credit double,
        amt_annuity double, amt_goods_price double, days_birth int, days_employed int,
        days_registration double, days_id_publish int, days_last_phone_change double,
        ext_source_1 double, ext_source_2 double, ext_source_3 double, own_car_age double,
        home_floors double, home_area double, officer_note string
    """),
    optional=("ext_source_1", "own_car_age", "home_area", "officer_note"),
    counts=("cnt_fam_members",),
    derivations=(features.tenure_years, features.income_ratios),
    derived=parse_column_types("""
        age_years double, employment_years double,
        credit_income_ratio double, annuity_income_ratio double
    """),
    derived_from=(
        "days_birth",
        "days_employed",
        "amt_income_total",
        "amt_credit",
        "amt_annuity",
    ),
)

BUREAU = TableSpec(
    "bureau",
    parse_column_types("""
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_type string,
        credit_day_overdue int, days_credit int, days_credit_enddate double,
        days_enddate_fact double, days_credit_update int, amt_credit_sum double,
        amt_credit_sum_debt double, amt_credit_sum_limit double, amt_credit_sum_overdue double,
        dispute_note string
    """),
    optional=("dispute_note",),
    amount_rules={
        "amt_credit_sum": is_unknown_amount,
        "amt_credit_sum_debt": is_negative,
        "amt_credit_sum_limit": is_negative,
    },
    derivations=(features.bureau_ratios,),
    derived=parse_column_types("debt_credit_ratio double, overdue_credit_ratio double"),
    derived_from=("amt_credit_sum", "amt_credit_sum_debt", "amt_credit_sum_overdue"),
)

BUREAU_BALANCE = TableSpec(
    "bureau_balance",
    parse_column_types("sk_id_bureau bigint, months_balance int, status string"),
)

PREVIOUS_APPLICATION = TableSpec(
    "previous_application",
    parse_column_types("""
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string,
        name_contract_status string, channel_type string, amt_annuity double,
        amt_application double, amt_credit double, amt_goods_price double, rate_interest double,
        cnt_payment double, nflag_insured_on_approval double, days_decision int,
        days_first_drawing double, days_first_due double, days_last_due_1st_version double,
        days_last_due double, days_termination double
    """),
    optional=("rate_interest",),
    counts=("cnt_payment", "nflag_insured_on_approval"),
    derivations=(features.previous_ratios,),
    derived=parse_column_types(
        "credit_application_ratio double, credit_goods_ratio double"
    ),
    derived_from=("amt_application", "amt_credit", "amt_goods_price"),
)

POS_CASH_BALANCE = TableSpec(
    "pos_cash_balance",
    parse_column_types("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment double,
        cnt_instalment_future double, name_contract_status string, sk_dpd int, sk_dpd_def int
    """),
    counts=("cnt_instalment", "cnt_instalment_future"),
    derivations=(features.pos_features,),
    derived=parse_column_types("installment_remaining int"),
    derived_from=("cnt_instalment", "cnt_instalment_future"),
)

CREDIT_CARD_BALANCE = TableSpec(
    "credit_card_balance",
    parse_column_types("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
        amt_credit_limit_actual int, amt_drawings_atm_current double, amt_drawings_current double,
        amt_drawings_other_current double, amt_drawings_pos_current double,
        amt_inst_min_regularity double, amt_payment_current double,
        amt_payment_total_current double, amt_receivable_principal double, amt_recivable double,
        amt_total_receivable double, cnt_drawings_atm_current double,
        cnt_drawings_other_current double, cnt_drawings_pos_current double,
        cnt_instalment_mature_cum double, name_contract_status string
    """),
    counts=(
        "cnt_drawings_atm_current",
        "cnt_drawings_other_current",
        "cnt_drawings_pos_current",
        "cnt_instalment_mature_cum",
    ),
    amount_rules={
        "amt_drawings_atm_current": is_negative,
        "amt_drawings_current": is_negative,
    },
    derivations=(features.card_ratios,),
    derived=parse_column_types(
        "credit_utilization_ratio double, payment_to_balance_ratio double"
    ),
    derived_from=(
        "amt_balance",
        "amt_credit_limit_actual",
        "amt_payment_total_current",
    ),
)

INSTALLMENTS_PAYMENTS = TableSpec(
    "installments_payments",
    parse_column_types("""
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_number int, days_instalment double,
        days_entry_payment double, amt_instalment double, amt_payment double
    """),
    derivations=(features.payment_features,),
    derived=parse_column_types("payment_difference double, payment_ratio double"),
    derived_from=("amt_instalment", "amt_payment"),
)

SPECS = {
    spec.name: spec
    for spec in (
        APPLICATION,
        BUREAU,
        BUREAU_BALANCE,
        PREVIOUS_APPLICATION,
        POS_CASH_BALANCE,
        CREDIT_CARD_BALANCE,
        INSTALLMENTS_PAYMENTS,
    )
}

# Application feed message schema: event metadata followed by all application columns.
FEED = "application_feed"
FEED_COLUMNS = {
    **parse_column_types(
        "event_id bigint, submitted_ts timestamp, received_ts timestamp"
    ),
    **APPLICATION.columns,
}
