SELECT date, product, category, quantity, price FROM retail_sales
