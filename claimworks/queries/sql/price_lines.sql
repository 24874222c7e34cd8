-- with: visits, priced
SELECT * FROM priced
