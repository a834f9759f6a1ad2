"""Column expressions: text casing, email domains, durations, tenure, exact money arithmetic, bins."""

from cadenza.functions.text import email_domain, word_capitalize
from cadenza.functions.time import completed_years, duration_mm_ss, duration_seconds, calendar_day
from cadenza.functions.money import money, round_div, growth_percent, times_rate
from cadenza.functions.bins import right_closed_label

__all__ = [
    "email_domain", "word_capitalize", "completed_years", "duration_mm_ss", "duration_seconds",
    "calendar_day", "money", "round_div", "growth_percent", "times_rate", "right_closed_label",
]
