-- Results with location, SP-III-FT coordinates and values in ug/l.
SELECT * FROM view
