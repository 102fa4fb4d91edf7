SELECT * FROM matrix WHERE round(score, 9) >= 0.9
