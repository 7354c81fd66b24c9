"""Column names shared by more than one module."""

# Ledger columns: one row per earnings statement. IVA is VAT and ISR is income tax.
EARNER = "earner_uuid"
PERIOD = "period"
CATEGORY = "vehicle_category"
GROSS = "gross_monthly_income"
SERVICE = "service_income"
TIPS = "tips_amount"
REFERRALS = "referral_bonuses"
PROMOTIONS = "promotional_incentives"
CASH = "cash_collections_adjustment"
IVA = "iva_withheld"
ISR = "isr_withheld"
PAYOUT_DATE = "payout_date"
SERVICE_START = "service_period_start"
SERVICE_END = "service_period_end"

STRING_COLUMNS = (EARNER, PERIOD, CATEGORY)
COMPONENT_COLUMNS = (SERVICE, TIPS, REFERRALS, PROMOTIONS, CASH)
AMOUNT_COLUMNS = (GROSS, *COMPONENT_COLUMNS, IVA, ISR)
DATE_COLUMNS = (PAYOUT_DATE, SERVICE_START, SERVICE_END)
LEDGER_COLUMNS = (*STRING_COLUMNS, *AMOUNT_COLUMNS, *DATE_COLUMNS)
EARNER_MONTH_KEY = (EARNER, PERIOD)

# Source lineage of each input line.
FILE_NAME = "file_name"
LINE_NO = "line_no"
LINE_TEXT = "line_text"

# Policy parameters applied to each row.
MULTIPLIER = "vehicle_multiplier"
THRESHOLD = "threshold"
TOLERANCE = "tax_discrepancy_tolerance"
IVA_RATE = "iva_reference_rate"
PRESUMED_INCOME = "presumptive_base"

# Classification columns. INCOME, NET and STATUS without a prefix refer to the defense position.
CLEANSED_INCOME = "income_without_tips"
INCOME = "income_excluding_referrals"
CONSERVATIVE_INCOME = "income_including_referrals"
NET = "net_income_defense_position"
CONSERVATIVE_NET = "net_income_conservative_position"
PRESUMPTIVE_NET = "net_income_presumptive_4_smgv"
STATUS = "imss_status_defense_position"
CONSERVATIVE_STATUS = "imss_status_conservative_position"
PRESUMPTIVE_STATUS = "imss_status_presumptive_4_smgv"
IVA_BASE = "iva_reference_base"
IVA_CHECK = "iva_consistency_check"
BONUS_FREE = "is_iva_clean_sample"
REFERRAL_FLAG = "referral_defense_flag"
PRESUMPTIVE_FLAG = "presumptive_risk_flag"
SCENARIO = "primary_strategy_scenario"

RESULT_COLUMNS = (
    *STRING_COLUMNS,
    *AMOUNT_COLUMNS,
    IVA_BASE,
    IVA_CHECK,
    MULTIPLIER,
    CLEANSED_INCOME,
    INCOME,
    CONSERVATIVE_INCOME,
    NET,
    CONSERVATIVE_NET,
    PRESUMPTIVE_NET,
    STATUS,
    CONSERVATIVE_STATUS,
    PRESUMPTIVE_STATUS,
    BONUS_FREE,
    REFERRAL_FLAG,
    PRESUMPTIVE_FLAG,
    SCENARIO,
)

# Summary and history columns.
GROUP = "category_group"
HEAD_COUNT = "total_earners"
DISTANCE = "distance_to_threshold"
MONTH_NO = "month_no"
MONTH_NET = "net_income"
