-- Solves each row of a table named equations, whose 3 by 3 matrix has the columns a, b and c, for the vector y.
SELECT *, array_inner_product(a, array_cross_product(b, c)) AS determinant,
    array_inner_product(y, array_cross_product(b, c)) / determinant AS x1,
    array_inner_product(a, array_cross_product(y, c)) / determinant AS x2,
    array_inner_product(a, array_cross_product(b, y)) / determinant AS x3
FROM equations
