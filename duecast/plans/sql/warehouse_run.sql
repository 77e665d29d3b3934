WITH loaded AS {warehouse_bronze}
SELECT * FROM {risk_scorecard: loaded}
