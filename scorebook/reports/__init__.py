"""Reports over the stored tables, implemented as DataFrame transformations.

In all reports, string comparisons are exact, duplicate matches are not deduplicated, and every
delivery counts as a ball faced, including wides.
"""
