-- with: visits, priced, adjudicated
SELECT * FROM adjudicated
