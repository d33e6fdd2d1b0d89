-- uses: refreshed_cte
SELECT * FROM refreshed
