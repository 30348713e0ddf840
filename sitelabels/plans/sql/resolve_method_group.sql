-- Member rows of the analyte group 'gw site COCs'.
SELECT DISTINCT grp_name, analytic_method, fraction, cas_rn, parameter FROM m WHERE grp_code = 'GW SITE COCS'
