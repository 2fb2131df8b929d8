"""Operators: DataFrame-to-DataFrame steps of the ad-log reports."""
