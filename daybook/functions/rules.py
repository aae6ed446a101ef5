"""Business rules that derive a user's study status on a given day."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.periods import SEMESTERS, PeriodCalendar, relative_period
from daybook.functions.values import first_match

EU, US = "eu", "us"
STUDENT, PHYSICIAN = "student", "physician"

# The main exam falls in a user's tenth semester, three years after the preclinical exam.
EXAM_SEMESTER = 10
YEARS_BETWEEN_EXAMS = 3
DEFAULT_EXAM_DAY = "15"

BEFORE_STUDIES, UNKNOWN = "pre_cycle", "Unknown"

# Maps each EU study phase to its last personal semester. The codes cover the preclinical phase
# and its exam, the clinical phase and the main exam, and the final year.
PHASES = {BEFORE_STUDIES: 0, "VK": 3, "M1": 4, "K": 9, "M2": 10, "PJ-M3-A05": 13}
GRADUATE = "A"
SELF_DECLARED_GRADUATE = "A-label"
UNKNOWN_PHASE = "Unknown DE"
EU_STATUSES = (*PHASES, GRADUATE, SELF_DECLARED_GRADUATE, UNKNOWN_PHASE)

# Occupation name and last personal semester of each residency year.
RESIDENCY_YEARS = (
    "doctor t1",
    "doctor t2",
    "doctor t3",
    "doctor t4",
    "doctor t5",
    "doctor t6",
)
RESIDENCY_LAST_SEMESTERS = (17, 19, 21, 23, 25, 27)
SPECIALIST = "specialist"

STUDY_YEARS = ("1st year", "2nd year", "3rd year", "4th year", "5th year", "6th year")

# Countries whose schools run the five-year Caribbean programme.
CARIBBEAN = tuple("AG AI AW BB BQ BZ CW DM GD JM KN KY LC MS PR SX TT VC".split())


@dataclass(frozen=True)
class Programme:
    """A course of ``years`` academic years, each starting on the first day of ``turn_month``.

    A programme with no ``countries`` is the fallback for countries no earlier programme matches.
    """

    code: str
    years: int
    turn_month: int
    countries: tuple[str, ...] = ()

    def takes(self, country: Column) -> Column:
        return country.isin(*self.countries) if self.countries else country.isNotNull()

    def status(
        self, day: Column, graduation_year: Column, profession: Column
    ) -> Column:
        academic_year = F.year(F.add_months(day, 13 - self.turn_month))
        year_labels = F.lit(list(STUDY_YEARS[: self.years]))
        year_index = (academic_year - graduation_year + (self.years - 1)).cast("int")
        return (
            F.when(graduation_year < academic_year, PHYSICIAN)
            .when(graduation_year >= academic_year + self.years, BEFORE_STUDIES)
            .when(graduation_year.isNotNull(), F.get(year_labels, year_index))
            .when(profession == PHYSICIAN, "physician label")
            .otherwise(f"{UNKNOWN} {self.code}")
        )


PROGRAMMES = (
    Programme("US", years=4, turn_month=6, countries=("US",)),
    Programme("CB", years=5, turn_month=6, countries=CARIBBEAN),
    Programme("INT", years=6, turn_month=7),
)


def parse_exam_date(year: Column, month: Column, day: Column) -> Column:
    """Parse an exam date from three string columns. Invalid input gives null, never an error."""
    date_str = F.concat(
        year, F.lit("-"), month, F.lit("-"), F.coalesce(day, F.lit(DEFAULT_EXAM_DAY))
    )
    is_well_formed = date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return F.when(is_well_formed, date_str.try_cast("date"))


def personal_semester(semester: Column, exam_semester: Column) -> Column:
    """Renumber a calendar semester relative to the user's exam. Null without an exam semester."""
    return relative_period(semester, exam_semester, EXAM_SEMESTER)


def semester_status(user_semester: Column, profession: Column) -> Column:
    """Map a personal semester to its EU study phase."""
    phase_cases = [
        (user_semester <= last_semester, phase)
        for phase, last_semester in PHASES.items()
    ]
    graduate_cases = [
        (profession == PHYSICIAN, SELF_DECLARED_GRADUATE),
        (user_semester.isNotNull(), GRADUATE),
    ]
    return first_match(phase_cases + graduate_cases, UNKNOWN_PHASE)


@dataclass(frozen=True)
class StatusRules:
    """Status rules, expressed over the columns of a profile version.

    Two corrections are disabled by default because they restate published figures:

    - ``count_last_day_exams``: an exam on a semester's last day belongs to that semester.
      Otherwise its semester is null and its candidates have an unknown status.
    - ``full_residency``: graduates go through all six residency years. Otherwise they become
      specialists after the fourth.
    """

    calendar: PeriodCalendar = SEMESTERS
    programmes: tuple[Programme, ...] = PROGRAMMES
    count_last_day_exams: bool = False
    full_residency: bool = False

    def exam_semester(self, exam_date: Column) -> Column:
        return self.calendar.period_of(
            exam_date, include_last_day=self.count_last_day_exams
        )

    def programme(self) -> Column:
        """Return the version's programme code. Null outside region ``us`` or without a country."""
        return self._by_programme(lambda programme: programme.code)

    def year_turn(self, day: Column) -> Column:
        """Return the start of the academic year containing ``day``. Null without a programme."""
        start_month = self._by_programme(lambda programme: programme.turn_month)
        return F.make_date(
            F.year(day) - (F.month(day) < start_month).cast("int"),
            start_month,
            F.lit(1),
        )

    def cohort_status(self, day: Column) -> Column:
        """Return the non-EU status: the programme year, counted back from graduation."""
        graduation_year = F.col("graduation_year")
        profession = F.col("profession")
        return self._by_programme(
            lambda programme: programme.status(day, graduation_year, profession),
            UNKNOWN,
        )

    def status(self, day: Column, user_semester: Column) -> Column:
        """Return the status for any region. Never null."""
        phase = semester_status(user_semester, F.col("profession"))
        return F.when(F.col("region") == EU, phase).otherwise(self.cohort_status(day))

    def first_graduate_day(self, start: Column, end: Column) -> Column:
        """Return the first day in ``[start, end]`` with graduate status, or null."""
        semester = F.col("exam_semester") + (max(PHASES.values()) + 1 - EXAM_SEMESTER)
        day = F.greatest(start, self.calendar.start_of(semester))
        can_graduate = (F.col("region") == EU) & ~F.col("profession").eqNullSafe(
            PHYSICIAN
        )
        in_range = (start <= end) & (day <= end) & self.calendar.covers(day)
        return F.when(can_graduate & semester.isNotNull() & in_range, day)

    def graduate_occupation(self, status: Column, user_semester: Column) -> Column:
        """Infer a graduate's occupation name from their semester. Null for non-graduates."""
        occupations = RESIDENCY_YEARS if self.full_residency else RESIDENCY_YEARS[:4]
        cases = [
            (user_semester <= last, name)
            for name, last in zip(occupations, RESIDENCY_LAST_SEMESTERS)
        ]
        return F.when(status == GRADUATE, first_match(cases, SPECIALIST))

    def _by_programme(self, value_fn, default: str | None = None) -> Column:
        in_region = F.col("region") == US
        country = F.col("profession_country_id")
        cases = [
            (in_region & prog.takes(country), value_fn(prog))
            for prog in self.programmes
        ]
        return first_match(cases, default)


DEFAULT_RULES = StatusRules()
CORRECTED_RULES = StatusRules(count_last_day_exams=True, full_residency=True)
