"""Column expressions shared by the jobs; all are built-in Spark functions."""

from feedline.functions.parsing import (
    brand_folder_of,
    date_from_file_name,
    date_text_of,
    distributor_of_file,
    file_name_of,
    lenient_integer,
    path_part,
)
from feedline.functions.calendar import date_code, iso_week, iso_year, month_start, week_monday
from feedline.functions.text import norm_brand, units_value

__all__ = [
    "brand_folder_of", "date_from_file_name", "date_text_of", "distributor_of_file",
    "file_name_of", "lenient_integer", "path_part",
    "date_code", "iso_week", "iso_year", "month_start", "week_monday",
    "norm_brand", "units_value",
]
