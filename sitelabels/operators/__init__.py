"""DataFrame operators of the label reports.

Every operator keys its joins, windows and groupings by ``facility_id``
(and, for request batches, by ``request_id``), so one job serves one site
or all of them.
"""
