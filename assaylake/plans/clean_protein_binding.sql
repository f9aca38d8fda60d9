SELECT * FROM protein_binding WHERE affinity > 5.0 AND NOT isnan(affinity)
