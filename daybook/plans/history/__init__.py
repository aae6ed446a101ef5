"""Interval-based history tables: versions with their date ranges, exams and semesters."""
