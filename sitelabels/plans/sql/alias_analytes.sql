-- Display names of the group members: alias first, stored name for sorting.
g AS (SELECT DISTINCT grp_name, analytic_method, fraction, cas_rn, parameter FROM m WHERE grp_code = 'GW SITE COCS')
SELECT g.analytic_method, g.fraction, g.cas_rn, coalesce(g.parameter, a.chemical_name) AS display_name,
       a.chemical_name AS sort_name
FROM g JOIN a ON g.cas_rn = a.cas_rn
