"""Domain model that derives profile, study and career date intervals from the version log.

These DataFrame transformations implement the business rules used by the jobs in ``daybook.plans``
and ``daybook.streaming``.
"""
