-- with: visits, priced
SELECT * FROM totalled
